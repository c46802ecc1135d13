-- duplicate_content_groups: reference rows in DuckDB SQL over the tables of one folder.
SELECT sha256(content) AS content_sha256, count(*) AS n_rows, count(DISTINCT uuid) AS n_uuids,
       count(DISTINCT file_name) AS n_file_names
FROM index_docs WHERE content IS NOT NULL GROUP BY content HAVING count(DISTINCT uuid) >= 2

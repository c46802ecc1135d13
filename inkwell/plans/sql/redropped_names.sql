-- redropped_names: reference rows in DuckDB SQL over the tables of one folder.
SELECT path, count(DISTINCT modificationTime) AS n_versions, min(modificationTime) AS first_seen,
       max(modificationTime) AS last_seen
FROM inbox_files GROUP BY path HAVING count(DISTINCT modificationTime) > 1

-- dedupe_index_replays: reference rows in DuckDB SQL over the tables of one folder.
SELECT min(doc_id) AS doc_id, uuid, file_name, file_size_mb, file_extension, content, last_edit,
       category, summary, reliability, timestamp
FROM index_docs
GROUP BY uuid, file_name, file_size_mb, file_extension, content, last_edit, category, summary, reliability, timestamp

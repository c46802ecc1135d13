-- content_base64: reference rows in DuckDB SQL over the tables of one folder.
WITH files AS (SELECT DISTINCT ON (path, modificationTime) * FROM inbox_files ORDER BY path, modificationTime)
SELECT path, modificationTime, base64(content) AS content_base64 FROM files

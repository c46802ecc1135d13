-- detect_format: reference rows in DuckDB SQL over the tables of one folder.
WITH files AS (SELECT DISTINCT ON (path, modificationTime) * FROM inbox_files ORDER BY path, modificationTime)
SELECT path, modificationTime, CASE
    WHEN suffix(lower(path), '.png') OR suffix(lower(path), '.jpg') OR suffix(lower(path), '.jpeg')
      OR suffix(lower(path), '.tiff') OR suffix(lower(path), '.bmp') OR suffix(lower(path), '.gif') THEN 'image'
    WHEN suffix(lower(path), '.pdf') THEN 'pdf'
    WHEN suffix(lower(path), '.txt') THEN 'text'
    ELSE 'unsupported' END AS format FROM files

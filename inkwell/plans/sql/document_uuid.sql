-- document_uuid: reference rows in DuckDB SQL over the tables of one folder.
WITH files AS (SELECT DISTINCT ON (path, modificationTime) * FROM inbox_files ORDER BY path, modificationTime)
SELECT path, modificationTime,
       (substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 1, 8) || '-' || substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 9, 4) || '-5' || substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 14, 3) || '-' || translate(substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 18, 3) || '-' || substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 21, 12)) AS uuid
FROM files

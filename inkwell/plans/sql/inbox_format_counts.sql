-- inbox_format_counts: reference rows in DuckDB SQL over the tables of one folder.
WITH files AS (SELECT DISTINCT ON (path, modificationTime) * FROM inbox_files ORDER BY path, modificationTime),
located AS (
  SELECT f.*, i.inbox_id, i.root, i.time_zone, i.archive_root
  FROM files f LEFT JOIN (
    SELECT path, modificationTime, arg_max(inbox_id, length(root)) AS inbox_id
    FROM files JOIN inboxes ON starts_with(path, root) GROUP BY path, modificationTime
  ) m USING (path, modificationTime)
  LEFT JOIN inboxes i ON i.inbox_id = m.inbox_id
),
classified AS (
  SELECT *, CASE
      WHEN root IS NULL THEN 'outside'
      WHEN contains(substring(path, length(root) + 1), '/') THEN 'subfolder'
      WHEN starts_with(string_split(path, '/')[-1], '.') OR starts_with(string_split(path, '/')[-1], '_') THEN 'hidden'
      WHEN length <= 0 THEN 'empty' END AS skip_reason
  FROM located
)
SELECT inbox_id, CASE
    WHEN suffix(lower(path), '.png') OR suffix(lower(path), '.jpg') OR suffix(lower(path), '.jpeg')
      OR suffix(lower(path), '.tiff') OR suffix(lower(path), '.bmp') OR suffix(lower(path), '.gif') THEN 'image'
    WHEN suffix(lower(path), '.pdf') THEN 'pdf'
    WHEN suffix(lower(path), '.txt') THEN 'text'
    ELSE 'unsupported' END AS format, count(*) AS n_files, count(*) FILTER (WHERE skip_reason IS NULL) AS n_taken,
       count(*) FILTER (WHERE skip_reason IS NOT NULL) AS n_skipped,
       coalesce(sum(length) FILTER (WHERE skip_reason IS NULL), 0) / 1048576.0 AS taken_mb
FROM classified GROUP BY ALL

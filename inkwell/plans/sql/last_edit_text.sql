-- last_edit_text: reference rows in DuckDB SQL over the tables of one folder.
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
SELECT path, modificationTime, strftime(timezone(coalesce(time_zone, 'UTC'), modificationTime), '%a %b ') || lpad(day(timezone(coalesce(time_zone, 'UTC'), modificationTime))::VARCHAR, 2, ' ') || strftime(timezone(coalesce(time_zone, 'UTC'), modificationTime), ' %H:%M:%S %Y') AS last_edit FROM classified

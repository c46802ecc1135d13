-- build_records: reference rows in DuckDB SQL over the tables of one folder.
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
),
pages AS (
  SELECT path, modificationTime, count(*) AS n_pages,
         CASE WHEN bool_or(layer_text IS NULL) THEN NULL ELSE coalesce(string_agg(layer_text, '' ORDER BY page_no), '') END AS layer,
         CASE WHEN bool_or(ocr_text IS NULL) THEN NULL ELSE coalesce(string_agg(ocr_text, '' ORDER BY page_no), '') END AS ocr,
         count(*) FILTER (WHERE layer_text = '') AS n_empty,
         max(ocr_text) FILTER (WHERE page_no = 1) AS first_ocr,
         count(*) FILTER (WHERE page_no = 1) AS has_first
  FROM file_pages GROUP BY path, modificationTime
),
extracted AS (
  SELECT f.path, f.modificationTime, f.length, f.fmt AS format, f.time_zone, CASE fmt
      WHEN 'text' THEN regexp_replace(try(decode(f.content)), '\r\n?', chr(10), 'g')
      WHEN 'image' THEN p.first_ocr
      WHEN 'pdf' THEN CASE WHEN ((CASE WHEN f.length = 0 THEN NULL WHEN p.n_pages IS NULL THEN '' ELSE p.layer END) IS NULL OR (CASE WHEN f.length = 0 THEN NULL WHEN p.n_pages IS NULL THEN '' ELSE p.layer END) = '') THEN CASE WHEN f.length = 0 THEN NULL WHEN p.n_pages IS NULL THEN '' ELSE p.ocr END ELSE CASE WHEN f.length = 0 THEN NULL WHEN p.n_pages IS NULL THEN '' ELSE p.layer END END
      ELSE 'content-not-classified' END AS content,
         p.n_pages, p.n_empty, (CASE WHEN f.length = 0 THEN NULL WHEN p.n_pages IS NULL THEN '' ELSE p.layer END) IS NULL AS layer_failed, ((CASE WHEN f.length = 0 THEN NULL WHEN p.n_pages IS NULL THEN '' ELSE p.layer END) IS NULL OR (CASE WHEN f.length = 0 THEN NULL WHEN p.n_pages IS NULL THEN '' ELSE p.layer END) = '') AS used_ocr
  FROM (SELECT *, CASE
    WHEN suffix(lower(path), '.png') OR suffix(lower(path), '.jpg') OR suffix(lower(path), '.jpeg')
      OR suffix(lower(path), '.tiff') OR suffix(lower(path), '.bmp') OR suffix(lower(path), '.gif') THEN 'image'
    WHEN suffix(lower(path), '.pdf') THEN 'pdf'
    WHEN suffix(lower(path), '.txt') THEN 'text'
    ELSE 'unsupported' END AS fmt FROM classified WHERE skip_reason IS NULL) f
  LEFT JOIN pages p USING (path, modificationTime)
),
records AS (
  SELECT path, modificationTime,
         (substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 1, 8) || '-' || substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 9, 4) || '-5' || substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 14, 3) || '-' || translate(substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 18, 3) || '-' || substring(sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(path || '-' || strftime(modificationTime AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%f'))), 21, 12)) AS uuid,
         string_split(path, '/')[-1] AS file_name, (length / 1048576.0)::FLOAT AS file_size_mb, regexp_extract(string_split(path, '/')[-1], '(?s)^\.*[^.].*(\.[^.]*)$', 1) AS file_extension,
         content, strftime(timezone(coalesce(time_zone, 'UTC'), modificationTime), '%a %b ') || lpad(day(timezone(coalesce(time_zone, 'UTC'), modificationTime))::VARCHAR, 2, ' ') || strftime(timezone(coalesce(time_zone, 'UTC'), modificationTime), ' %H:%M:%S %Y') AS last_edit, content IS NULL AS extract_failed
  FROM extracted
)
SELECT * FROM records

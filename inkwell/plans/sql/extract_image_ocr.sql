-- extract_image_ocr: reference rows in DuckDB SQL over the tables of one folder.
WITH files AS (SELECT DISTINCT ON (path, modificationTime) * FROM inbox_files ORDER BY path, modificationTime),
pages AS (
  SELECT path, modificationTime, count(*) AS n_pages,
         CASE WHEN bool_or(layer_text IS NULL) THEN NULL ELSE coalesce(string_agg(layer_text, '' ORDER BY page_no), '') END AS layer,
         CASE WHEN bool_or(ocr_text IS NULL) THEN NULL ELSE coalesce(string_agg(ocr_text, '' ORDER BY page_no), '') END AS ocr,
         count(*) FILTER (WHERE layer_text = '') AS n_empty,
         max(ocr_text) FILTER (WHERE page_no = 1) AS first_ocr,
         count(*) FILTER (WHERE page_no = 1) AS has_first
  FROM file_pages GROUP BY path, modificationTime
)
SELECT f.path, f.modificationTime, p.first_ocr AS content
FROM files f LEFT JOIN pages p USING (path, modificationTime) WHERE CASE
    WHEN suffix(lower(f.path), '.png') OR suffix(lower(f.path), '.jpg') OR suffix(lower(f.path), '.jpeg')
      OR suffix(lower(f.path), '.tiff') OR suffix(lower(f.path), '.bmp') OR suffix(lower(f.path), '.gif') THEN 'image'
    WHEN suffix(lower(f.path), '.pdf') THEN 'pdf'
    WHEN suffix(lower(f.path), '.txt') THEN 'text'
    ELSE 'unsupported' END = 'image'

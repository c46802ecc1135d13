-- read_jsonl: reference rows in DuckDB SQL over the tables of one folder.
WITH l AS (SELECT part_file, line_no, regexp_replace(line, '^[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+$', '', 'g') AS v FROM ingest_lines),
j AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM l WHERE v <> ''),
k AS (SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS ok FROM j),
m AS (SELECT *, CASE WHEN ok THEN jv END AS oj FROM k)
SELECT part_file, line_no, CASE WHEN ok THEN CASE json_type(oj, '$.uuid') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.uuid') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.uuid')::VARCHAR END END AS uuid,
       CASE WHEN ok THEN CASE json_type(oj, '$.file_name') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.file_name') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.file_name')::VARCHAR END END AS file_name,
       CASE WHEN ok THEN CASE WHEN json_type(oj, '$.file_size_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(oj, '$.file_size_mb')::DOUBLE::FLOAT END END AS file_size_mb,
       CASE WHEN ok THEN CASE json_type(oj, '$.file_extension') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.file_extension') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.file_extension')::VARCHAR END END AS file_extension,
       CASE WHEN ok THEN CASE json_type(oj, '$.content') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.content') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.content')::VARCHAR END END AS content,
       CASE WHEN ok THEN CASE json_type(oj, '$.last_edit') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.last_edit') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.last_edit')::VARCHAR END END AS last_edit, NOT ok AS corrupt FROM m

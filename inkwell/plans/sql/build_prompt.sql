-- build_prompt: reference rows in DuckDB SQL over the tables of one folder.
WITH decoded AS (
  SELECT partition, "offset", value, v, ok,
       CASE WHEN ok THEN CASE json_type(oj, '$.uuid') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.uuid') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.uuid')::VARCHAR END END AS uuid,
       CASE WHEN ok THEN CASE json_type(oj, '$.file_name') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.file_name') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.file_name')::VARCHAR END END AS file_name,
       CASE WHEN ok THEN CASE WHEN json_type(oj, '$.file_size_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(oj, '$.file_size_mb')::DOUBLE::FLOAT END END AS file_size_mb,
       CASE WHEN ok THEN CASE json_type(oj, '$.file_extension') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.file_extension') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.file_extension')::VARCHAR END END AS file_extension,
       CASE WHEN ok THEN CASE json_type(oj, '$.content') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.content') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.content')::VARCHAR END END AS content,
       CASE WHEN ok THEN CASE json_type(oj, '$.last_edit') WHEN 'VARCHAR' THEN json_extract_string(oj, '$.last_edit') WHEN 'NULL' THEN NULL ELSE json_extract(oj, '$.last_edit')::VARCHAR END END AS last_edit
  FROM (SELECT *, CASE WHEN ok THEN jv END AS oj FROM (
          SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS ok FROM (
            SELECT partition, "offset", value, decode(value) AS v,
                   CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
            FROM messages)))
),
kept AS (SELECT * FROM decoded WHERE content IS NOT NULL AND content <> '')
SELECT partition, "offset", uuid, 'filename: ' || coalesce(file_name, 'None') || chr(10) || 'content: ' || substring(content, 1, 2300) AS prompt FROM kept

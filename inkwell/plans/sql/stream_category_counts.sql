-- stream_category_counts: reference rows in DuckDB SQL over the tables of one folder.
WITH e AS (WITH decoded AS (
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
  kept AS (SELECT * FROM decoded WHERE content IS NOT NULL AND content <> ''),
  calls AS (SELECT uuid, arg_min(request_id, request_id) AS request_id FROM model_replies WHERE attempt = 1 AND uuid IS NOT NULL GROUP BY uuid),
  call_reply AS (SELECT c.uuid, r.reply FROM calls c JOIN (SELECT DISTINCT ON (request_id) request_id, reply FROM model_replies ORDER BY request_id) r USING (request_id)),
  j AS (SELECT k.partition, k."offset", k.uuid, k.file_name, cr.reply FROM kept k LEFT JOIN call_reply cr ON k.uuid = cr.uuid),
  p AS (SELECT *, regexp_replace((CASE WHEN (CASE WHEN ((instr(reply, ', summary:') - 1)) = -1 THEN length(reply) - 1 ELSE ((instr(reply, ', summary:') - 1)) END) > ((instr(reply, 'category: ') - 1 + 10)) THEN substring(reply, ((instr(reply, 'category: ') - 1 + 10)) + 1, (CASE WHEN ((instr(reply, ', summary:') - 1)) = -1 THEN length(reply) - 1 ELSE ((instr(reply, ', summary:') - 1)) END) - ((instr(reply, 'category: ') - 1 + 10))) ELSE '' END), '^[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+$', '', 'g') AS category, regexp_replace((CASE WHEN (CASE WHEN ((instr(reply, ', reliability:') - 1)) = -1 THEN length(reply) - 1 ELSE ((instr(reply, ', reliability:') - 1)) END) > ((instr(reply, 'summary: ') - 1 + 9)) THEN substring(reply, ((instr(reply, 'summary: ') - 1 + 9)) + 1, (CASE WHEN ((instr(reply, ', reliability:') - 1)) = -1 THEN length(reply) - 1 ELSE ((instr(reply, ', reliability:') - 1)) END) - ((instr(reply, 'summary: ') - 1 + 9))) ELSE '' END), '^[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+$', '', 'g') AS summary, TRY_CAST(array_to_string(list_transform(string_split((CASE WHEN length(reply) > (instr(reply, 'reliability: ') - 1 + 13) THEN substring(reply, (instr(reply, 'reliability: ') - 1 + 13) + 1, length(reply)) ELSE '' END), ''), lambda ch: coalesce((unicode(ch) - list_filter([48, 1632, 1776, 1984, 2406, 2534, 2662, 2790, 2918, 3046, 3174, 3302, 3430, 3558, 3664, 3792, 3872, 4160, 4240, 6112, 6160, 6470, 6608, 6784, 6800, 6992, 7088, 7232, 7248, 42528, 43216, 43264, 43472, 43504, 43600, 44016, 65296, 66720, 68912, 69734, 69872, 69942, 70096, 70384, 70736, 70864, 71248, 71360, 71472, 71904, 72016, 72784, 73040, 73120, 73552, 92768, 92864, 93008, 120782, 120792, 120802, 120812, 120822, 123200, 123632, 124144, 125264, 130032], lambda z: unicode(ch) BETWEEN z AND z + 9)[1])::VARCHAR, '')), '') AS INTEGER) AS reliability FROM j)
  SELECT partition, "offset", uuid, file_name,
         CASE WHEN reply IS NULL THEN 'error' ELSE category END AS category,
         CASE WHEN reply IS NULL THEN 'error' ELSE summary END AS summary,
         CASE WHEN reply IS NULL THEN -1 ELSE reliability END AS reliability
  FROM p)
SELECT category, count(*) AS n_docs FROM e GROUP BY category

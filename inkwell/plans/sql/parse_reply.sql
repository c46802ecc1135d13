-- parse_reply: reference rows in DuckDB SQL over the tables of one folder.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, uuid, attempt, requested_at, reply, error FROM model_replies ORDER BY request_id)
SELECT request_id, uuid, regexp_replace((CASE WHEN (CASE WHEN ((instr(reply, ', summary:') - 1)) = -1 THEN length(reply) - 1 ELSE ((instr(reply, ', summary:') - 1)) END) > ((instr(reply, 'category: ') - 1 + 10)) THEN substring(reply, ((instr(reply, 'category: ') - 1 + 10)) + 1, (CASE WHEN ((instr(reply, ', summary:') - 1)) = -1 THEN length(reply) - 1 ELSE ((instr(reply, ', summary:') - 1)) END) - ((instr(reply, 'category: ') - 1 + 10))) ELSE '' END), '^[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+$', '', 'g') AS category, regexp_replace((CASE WHEN (CASE WHEN ((instr(reply, ', reliability:') - 1)) = -1 THEN length(reply) - 1 ELSE ((instr(reply, ', reliability:') - 1)) END) > ((instr(reply, 'summary: ') - 1 + 9)) THEN substring(reply, ((instr(reply, 'summary: ') - 1 + 9)) + 1, (CASE WHEN ((instr(reply, ', reliability:') - 1)) = -1 THEN length(reply) - 1 ELSE ((instr(reply, ', reliability:') - 1)) END) - ((instr(reply, 'summary: ') - 1 + 9))) ELSE '' END), '^[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+$', '', 'g') AS summary, TRY_CAST(array_to_string(list_transform(string_split((CASE WHEN length(reply) > (instr(reply, 'reliability: ') - 1 + 13) THEN substring(reply, (instr(reply, 'reliability: ') - 1 + 13) + 1, length(reply)) ELSE '' END), ''), lambda ch: coalesce((unicode(ch) - list_filter([48, 1632, 1776, 1984, 2406, 2534, 2662, 2790, 2918, 3046, 3174, 3302, 3430, 3558, 3664, 3792, 3872, 4160, 4240, 6112, 6160, 6470, 6608, 6784, 6800, 6992, 7088, 7232, 7248, 42528, 43216, 43264, 43472, 43504, 43600, 44016, 65296, 66720, 68912, 69734, 69872, 69942, 70096, 70384, 70736, 70864, 71248, 71360, 71472, 71904, 72016, 72784, 73040, 73120, 73552, 92768, 92864, 93008, 120782, 120792, 120802, 120812, 120822, 123200, 123632, 124144, 125264, 130032], lambda z: unicode(ch) BETWEEN z AND z + 9)[1])::VARCHAR, '')), '') AS INTEGER) AS reliability FROM r WHERE reply IS NOT NULL

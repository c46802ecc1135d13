-- parse_reply_strict: reference rows in DuckDB SQL over the tables of one folder.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, uuid, attempt, requested_at, reply, error FROM model_replies ORDER BY request_id),
s AS (SELECT request_id, uuid, reply, regexp_replace(reply, '^[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+$', '', 'g') AS t FROM r),
c AS (SELECT *, regexp_extract(t, '^category: (personal|business|game|payment|recipe|receipt|other), summary: ', 1) AS cat FROM s),
d AS (SELECT *, substring(t, length(cat) + 22, length(t)) AS rest FROM c),
e AS (SELECT *, instr(rest, ', reliability: ') AS k FROM d),
f AS (SELECT *, CASE WHEN k > 0 THEN regexp_replace(substring(rest, 1, k - 1), '^[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}\x{1C}-\x{1F}]+$', '', 'g') END AS summ,
             CASE WHEN k > 0 THEN substring(rest, k + 15, length(rest)) END AS num FROM e),
g AS (SELECT *, coalesce(reply IS NOT NULL AND cat <> '' AND k > 0 AND regexp_full_match(num, '[0-9]+')
                         AND TRY_CAST(num AS INTEGER) BETWEEN 1 AND 10, false) AS ok FROM f)
SELECT request_id, uuid, CASE WHEN ok THEN cat ELSE 'error' END AS category,
       CASE WHEN ok THEN summ ELSE 'error' END AS summary,
       CASE WHEN ok THEN TRY_CAST(num AS INTEGER) ELSE -1 END AS reliability, ok AS accepted
FROM g

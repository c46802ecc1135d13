-- documents_per_day: reference rows in DuckDB SQL over the tables of one folder.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}')
                 THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%g%z') END AS ts
  FROM index_docs)
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_docs, count(*) FILTER (WHERE (category = 'error' AND summary = 'error' AND reliability = -1)) AS n_errors
FROM t WHERE ts IS NOT NULL GROUP BY 1

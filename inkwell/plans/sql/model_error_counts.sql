-- model_error_counts: reference rows in DuckDB SQL over the tables of one folder.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, uuid, attempt, requested_at, reply, error FROM model_replies ORDER BY request_id)
SELECT split_part(error, ':', 1) AS error_class, count(*) AS n_requests, count(DISTINCT uuid) AS n_uuids,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM r WHERE error IS NOT NULL GROUP BY 1

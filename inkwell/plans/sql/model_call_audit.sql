-- model_call_audit: reference rows in DuckDB SQL over the tables of one folder.
WITH q AS (
  SELECT uuid, request_id, count(*) AS n_rows, bool_or(reply IS NULL) AS failed, bool_or(attempt = 1) AS first_call,
         max(attempt) AS attempt
  FROM model_replies WHERE uuid IS NOT NULL GROUP BY uuid, request_id)
SELECT uuid, count(*) AS n_requests, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE n_rows > 1) AS n_logged_twice, count(*) FILTER (WHERE first_call) AS n_first_calls,
       max(attempt)::INTEGER AS max_attempt
FROM q GROUP BY uuid

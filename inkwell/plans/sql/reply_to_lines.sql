-- reply_to_lines: reference rows in DuckDB SQL over the tables of one folder.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, uuid, attempt, requested_at, reply, error FROM model_replies ORDER BY request_id)
SELECT request_id, replace(reply, '; ', chr(10)) AS text FROM r WHERE reply IS NOT NULL

-- search_documents: reference rows in DuckDB SQL over the tables of one folder.
WITH t AS (SELECT *, regexp_extract_all(lower(content), '[\p{L}\p{Nd}]+') AS tokens FROM index_docs),
m AS (SELECT doc_id, uuid, file_name, category, reliability,
             (list_contains(tokens, 'forno')::INTEGER + list_contains(tokens, 'bonifico')::INTEGER
              + list_contains(tokens, 'caffè')::INTEGER) AS matched_terms FROM t)
SELECT doc_id, uuid, file_name, category, reliability, matched_terms::INTEGER AS matched_terms FROM m WHERE matched_terms > 0

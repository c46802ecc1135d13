-- avg_reliability_by_category_valid: reference rows in DuckDB SQL over the tables of one folder.
SELECT category, count(*) AS n_docs, avg(reliability)::DOUBLE AS avg_reliability FROM index_docs WHERE category IS NOT NULL AND NOT coalesce((category = 'error' AND summary = 'error' AND reliability = -1), false) GROUP BY category

-- category_keywords: reference rows in DuckDB SQL over the tables of one folder.
WITH d AS (SELECT category, unnest(list_distinct(regexp_extract_all(lower(content), '[\p{L}\p{Nd}]+'))) AS token FROM index_docs),
c AS (SELECT category, count(*) AS n_rows FROM index_docs GROUP BY category),
a AS (SELECT token, count(*) / (SELECT count(*) FROM index_docs) AS q FROM d GROUP BY token),
h AS (SELECT category, token, count(*) AS n_docs FROM d GROUP BY ALL),
s AS (SELECT category, token, n_docs, round((n_docs / n_rows - q) * (n_docs / n_rows) / q, 9) AS score
      FROM h JOIN c USING (category) JOIN a USING (token) WHERE n_docs >= 3)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY score DESC, token))::INTEGER AS rank, token, n_docs, score
FROM s WHERE score > 0 QUALIFY rank <= 10

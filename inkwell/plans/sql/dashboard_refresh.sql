-- dashboard_refresh: reference rows in DuckDB SQL over the tables of one folder.
WITH i AS (SELECT * FROM index_docs),
top5 AS (WITH g AS (SELECT reliability::VARCHAR AS bucket, count(*) AS n FROM index_docs WHERE reliability IS NOT NULL GROUP BY 1),
r AS (SELECT bucket, n, row_number() OVER (ORDER BY n DESC, bucket) AS pos FROM g)
SELECT pos::INTEGER AS position, bucket, n AS n_docs FROM r WHERE pos <= 5
UNION ALL
SELECT 6, 'Other', sum(n)::BIGINT FROM r WHERE pos > 5 HAVING count(*) > 0),
top3 AS (WITH g AS (SELECT file_extension, count(*) AS n_docs, avg(reliability)::DOUBLE AS avg_reliability
           FROM index_docs WHERE file_extension IS NOT NULL GROUP BY file_extension),
r AS (SELECT *, row_number() OVER (ORDER BY n_docs DESC, file_extension) AS rnk FROM g)
SELECT rnk::INTEGER AS rank, file_extension, n_docs, avg_reliability FROM r WHERE rnk <= 3)
SELECT 'reliability_top5' AS chart, bucket, position, n_docs, NULL::DOUBLE AS value FROM top5
UNION ALL
SELECT 'reliability_share', reliability::VARCHAR, NULL, NULL, 100.0 * count(*) / sum(count(*)) OVER ()
FROM i WHERE reliability IS NOT NULL GROUP BY reliability
UNION ALL
SELECT 'count_by_category', category, NULL, count(*), NULL FROM i WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'avg_size_by_reliability', reliability::VARCHAR, NULL, NULL, avg(file_size_mb::DOUBLE)
FROM i WHERE reliability IS NOT NULL GROUP BY reliability
UNION ALL
SELECT 'avg_reliability_by_category', category, NULL, NULL, avg(reliability)::DOUBLE FROM i WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'top3_extension_reliability', file_extension, rank, n_docs, avg_reliability FROM top3
UNION ALL
SELECT 'size_by_category', category, NULL, NULL, sum(file_size_mb::DOUBLE) FROM i WHERE category IS NOT NULL GROUP BY category

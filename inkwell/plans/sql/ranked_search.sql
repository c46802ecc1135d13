-- ranked_search: reference rows in DuckDB SQL over the tables of one folder.
WITH d AS (SELECT row_number() OVER () AS r, doc_id,
                  coalesce(regexp_extract_all(lower(content), '[\p{L}\p{Nd}]+'), []) AS tokens FROM index_docs),
s AS (SELECT count(*) AS n, avg(len(tokens)) AS a FROM d),
q(query, t) AS (VALUES ('fattura scadenza', 'fattura'), ('fattura scadenza', 'scadenza'), ('pasta forno basilico', 'pasta'),
                       ('pasta forno basilico', 'forno'), ('pasta forno basilico', 'basilico'), ('Caffè', 'caffè')),
f AS (SELECT query, t, r, doc_id, len(tokens) AS l, len(list_filter(tokens, lambda x: x = t)) AS f FROM d, q),
h AS (SELECT *, count(*) OVER (PARTITION BY query, t) AS nt FROM f WHERE f > 0),
b AS (SELECT query, r, doc_id, round(sum(ln(1 + (n - nt + 0.5) / (nt + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 9) AS score
      FROM h, s GROUP BY ALL)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id, r))::INTEGER AS rank, doc_id, score
FROM b QUALIFY rank <= 10

-- validate_enrichment: reference rows in DuckDB SQL over the tables of one folder.
SELECT doc_id, uuid, problem FROM (
  SELECT doc_id, uuid, CASE
      WHEN coalesce((category = 'error' AND summary = 'error' AND reliability = -1), false) THEN 'error'
      WHEN category IS NULL OR category NOT IN ('personal', 'business', 'game', 'payment', 'recipe', 'receipt', 'other') THEN 'category'
      WHEN reliability IS NULL OR reliability NOT BETWEEN 1 AND 10 THEN 'score' END AS problem
  FROM index_docs) WHERE problem IS NOT NULL

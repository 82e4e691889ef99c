-- Per model and class: true positives, predicted and actual counts over held-out rows (DuckDB).
WITH classes AS (SELECT * FROM (VALUES (0), (1), (2)) c(cls)),
models AS (SELECT model, count(*) AS rows, count(*) FILTER (actual = predicted) AS correct FROM holdout_scores GROUP BY model),
per_class AS (
  SELECT m.model, m.rows, m.correct, c.cls,
         (SELECT count(*) FROM holdout_scores h WHERE h.model = m.model AND h.actual = c.cls AND h.predicted = c.cls) AS tp,
         (SELECT count(*) FROM holdout_scores h WHERE h.model = m.model AND h.predicted = c.cls) AS pred,
         (SELECT count(*) FROM holdout_scores h WHERE h.model = m.model AND h.actual = c.cls) AS act
  FROM models m, classes c
), prf AS (
  SELECT *, CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS p, CASE WHEN act = 0 THEN 0.0 ELSE tp / act END AS r
  FROM per_class
), f AS (
  SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM prf
)

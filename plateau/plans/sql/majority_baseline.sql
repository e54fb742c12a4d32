WITH mc AS (
  SELECT CASE WHEN count(*) FILTER (WHERE churns = 1) > count(*) FILTER (WHERE churns = 0) THEN 1 ELSE 0 END AS m
  FROM labelled WHERE year <= 2023),
test AS (SELECT churns, (SELECT m FROM mc) AS p FROM labelled WHERE year >= 2024),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE p = churns) AS correct,
        count(*) FILTER (WHERE p = 1 AND churns = 1) AS tp, count(*) FILTER (WHERE p = 1) AS pp,
        count(*) FILTER (WHERE churns = 1) AS ap FROM test)
SELECT (SELECT m FROM mc) AS majority_class, n AS test_rows,
  CASE WHEN n > 0 THEN CAST(correct AS DOUBLE) / n END AS accuracy,
  CASE WHEN pp > 0 THEN CAST(tp AS DOUBLE) / pp ELSE 0.0 END AS precision,
  CASE WHEN ap > 0 THEN CAST(tp AS DOUBLE) / ap ELSE 0.0 END AS recall,
  CASE WHEN pp + ap > 0 THEN 2.0 * tp / (pp + ap) ELSE 0.0 END AS f1
FROM c

WITH active AS (
  SELECT DISTINCT o_custkey AS c, CAST(year(o_orderdate) AS INT) AS year FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
lab AS (SELECT a.year, CASE WHEN EXISTS (SELECT 1 FROM active b WHERE b.c = a.c AND b.year = a.year + 1) THEN 0 ELSE 1 END AS churned
  FROM active a WHERE a.year < (SELECT max(year) FROM active))
SELECT year, count(*) AS active, sum(churned) AS churned, CAST(sum(churned) AS DOUBLE) / count(*) AS churn_rate
FROM lab GROUP BY year

WITH next_years AS (
  SELECT a.year, a.primary_federation AS federation, b.primary_federation AS next_federation, count(*) AS lifters
  FROM churn_labels a LEFT JOIN panel2 b ON b.lifter_name = a.lifter_name AND b.year = a.year + 1
  GROUP BY ALL
)
SELECT *, CAST(lifters AS DOUBLE) / sum(lifters) OVER (PARTITION BY year, federation) AS share FROM next_years

SELECT band, count(*) AS rows, avg(churns) AS churn_rate FROM (
  SELECT churns, CAST(greatest(ceil(CASE WHEN avg_meets_per_year > m THEN m ELSE avg_meets_per_year END) - 1, 1) AS INT) AS band
  FROM training, (SELECT floor(least(max(avg_meets_per_year), 10)) + 1 AS m FROM training)
  WHERE avg_meets_per_year >= 1)
GROUP BY band

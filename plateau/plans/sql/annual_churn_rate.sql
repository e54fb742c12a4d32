SELECT year, count(*) AS active, count(*) FILTER (WHERE churns = 1) AS churned,
  CAST(count(*) FILTER (WHERE churns = 1) AS DOUBLE) / count(*) AS churn_rate
FROM churn_labels GROUP BY year

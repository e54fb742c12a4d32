SELECT year, primary_federation, count(*) AS rows, avg(churns) AS churn_rate,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY year) AS share_of_year
FROM labelled WHERE primary_federation IS NOT NULL
GROUP BY year, primary_federation

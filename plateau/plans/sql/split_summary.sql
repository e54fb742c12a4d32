SELECT split, count(*) AS rows, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM labelled) AS share,
  avg(churns) AS churn_rate, min(year) AS first_year, max(year) AS last_year FROM (
  SELECT *, CASE WHEN year <= 2022 THEN 'train' WHEN year = 2023 THEN 'validation' ELSE 'test' END AS split FROM labelled)
GROUP BY split

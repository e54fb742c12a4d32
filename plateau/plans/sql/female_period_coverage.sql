SELECT count(*) AS entries,
  count(*) FILTER (WHERE year BETWEEN 2015 AND 2025) AS in_period,
  100.0 * count(*) FILTER (WHERE year BETWEEN 2015 AND 2025) / count(*) AS pct_in_period
FROM full_power WHERE sex = 'F'

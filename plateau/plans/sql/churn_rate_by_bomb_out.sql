SELECT bombs > 0 AS bombed_out, count(*) AS rows, avg(churns) AS churn_rate
FROM training GROUP BY bombs > 0

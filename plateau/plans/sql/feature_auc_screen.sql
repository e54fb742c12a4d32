WITH v AS (
  SELECT churns, 'time_since_last_pb_year_end' AS feature, CAST(time_since_last_pb_year_end AS DOUBLE) AS x FROM labelled WHERE year = 2023
  UNION ALL SELECT churns, 'best_goodlift_of_year', best_goodlift_of_year FROM labelled WHERE year = 2023
  UNION ALL SELECT churns, 'improvement_gradient_within_year', improvement_gradient_within_year FROM labelled WHERE year = 2023
  UNION ALL SELECT churns, 'age', age FROM labelled WHERE year = 2023
  UNION ALL SELECT churns, 'avg_meets_per_year', avg_meets_per_year FROM labelled WHERE year = 2023),
f AS (SELECT DISTINCT feature FROM v),
nn AS (SELECT * FROM v WHERE x IS NOT NULL),
c AS (SELECT feature, x, count(*) FILTER (WHERE churns = 1) AS n1, count(*) FILTER (WHERE churns = 0) AS n0 FROM nn GROUP BY feature, x),
cum AS (SELECT *, coalesce(sum(n0) OVER (PARTITION BY feature ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below0 FROM c),
s AS (SELECT feature, sum(n1) AS p, sum(n0) AS q, sum(n1 * (below0 + 0.5 * n0)) AS w FROM cum GROUP BY feature)
SELECT f.feature, coalesce(s.p + s.q, 0) AS rows, CASE WHEN s.p > 0 AND s.q > 0 THEN s.w / (s.p * s.q) END AS auc
FROM f LEFT JOIN s USING (feature)

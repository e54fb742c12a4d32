SELECT year, feature,
  100.0 * avg(CASE WHEN missing THEN 1 ELSE 0 END) FILTER (WHERE churns = 0) AS pct_missing_retained,
  100.0 * avg(CASE WHEN missing THEN 1 ELSE 0 END) FILTER (WHERE churns = 1) AS pct_missing_churned,
  100.0 * avg(CASE WHEN missing THEN 1 ELSE 0 END) FILTER (WHERE churns = 1)
    - 100.0 * avg(CASE WHEN missing THEN 1 ELSE 0 END) FILTER (WHERE churns = 0) AS difference
FROM (SELECT year, churns, 'age' AS feature, age IS NULL AS missing FROM training
      UNION ALL SELECT year, churns, 'best_goodlift_of_year', best_goodlift_of_year IS NULL FROM training)
GROUP BY year, feature

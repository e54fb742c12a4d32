SELECT l.lifter_name, l.year, coalesce(l.age, m.med) AS age_imputed,
  CASE WHEN l.age IS NULL THEN 1 ELSE 0 END AS age_missing
FROM labelled l LEFT JOIN (SELECT year, median(age) AS med FROM labelled GROUP BY year) m USING (year)

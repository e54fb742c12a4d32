SELECT weight_class_kg,
  max(share) FILTER (WHERE year = 2020) AS share_2020,
  max(share) FILTER (WHERE year = 2021) AS share_2021,
  max(share) FILTER (WHERE year = 2021) - max(share) FILTER (WHERE year = 2020) AS change
FROM (SELECT weight_class_kg, year, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
      FROM study_full_power WHERE sex = 'F' GROUP BY weight_class_kg, year)
WHERE year IN (2020, 2021)
  AND weight_class_kg IN (SELECT weight_class_kg FROM record_totals WHERE sex = 'F' UNION SELECT '72')
GROUP BY weight_class_kg

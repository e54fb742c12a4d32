SELECT weight_class_kg, year, count(*) AS entries,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM study_full_power WHERE sex = 'F' GROUP BY weight_class_kg, year

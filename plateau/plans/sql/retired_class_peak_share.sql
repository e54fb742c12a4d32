SELECT weight_class_kg, year, entries, share FROM (
  SELECT *, row_number() OVER (PARTITION BY weight_class_kg ORDER BY share DESC, year) AS rn
  FROM (SELECT weight_class_kg, year, count(*) AS entries,
          100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
        FROM study_full_power WHERE sex = 'F' GROUP BY weight_class_kg, year)
  WHERE year BETWEEN 2015 AND 2020
    AND weight_class_kg NOT IN (SELECT weight_class_kg FROM record_totals WHERE sex = 'F'))
WHERE rn = 1

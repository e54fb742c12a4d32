SELECT sex, year, count(*) AS entries,
  count(*) FILTER (WHERE weight_class_kg IN (SELECT r.weight_class_kg FROM record_totals r WHERE r.sex = f.sex)) AS current_entries,
  100.0 * count(*) FILTER (WHERE weight_class_kg IN (SELECT r.weight_class_kg FROM record_totals r WHERE r.sex = f.sex)) / count(*) AS pct_current
FROM full_power f WHERE sex IN ('F', 'M') GROUP BY sex, year

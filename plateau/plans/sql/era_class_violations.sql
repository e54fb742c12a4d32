SELECT entry_id, sex, year, weight_class_kg FROM study_full_power s
WHERE sex IN ('F', 'M') AND NOT EXISTS (
  SELECT 1 FROM class_rules r WHERE r.sex = s.sex AND r.weight_class_kg = s.weight_class_kg
    AND s.year BETWEEN r.from_year AND r.to_year)

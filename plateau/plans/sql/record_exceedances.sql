SELECT f.entry_id, f.lifter_name, f.year, f.sex, f.weight_class_kg, f.total_kg, r.record_total_kg
FROM full_power f JOIN record_totals r ON r.sex = f.sex AND r.weight_class_kg = f.weight_class_kg
WHERE f.total_kg > r.record_total_kg

SELECT d.weight_class_kg, coalesce(m.n, 0) AS mx_entries
FROM (SELECT DISTINCT weight_class_kg FROM clean WHERE sex IN ('F', 'M')) d
LEFT JOIN (SELECT weight_class_kg, count(*) AS n FROM study_full_power WHERE sex = 'Mx' GROUP BY 1) m
USING (weight_class_kg)

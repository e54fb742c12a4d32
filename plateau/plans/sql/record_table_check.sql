SELECT sex, weight_class_kg, count(*) AS copies FROM record_totals
GROUP BY sex, weight_class_kg HAVING count(*) > 1

SELECT l.lifter_name, l.year, l.sex, c.class_value, c.weight_class_code
FROM (SELECT *, CASE WHEN weight_class_kg LIKE '%+' THEN TRY_CAST(rtrim(weight_class_kg, '+') AS DOUBLE) + 0.5
                     ELSE TRY_CAST(weight_class_kg AS DOUBLE) END AS cv FROM churn_labels) l
LEFT JOIN class_codes c ON c.sex = l.sex AND c.year = l.year AND c.class_value = l.cv

SELECT lifter_name, year,
  coalesce(age, (SELECT median(age) FROM training)) AS age_imputed,
  CASE WHEN age IS NULL THEN 1 ELSE 0 END AS age_missing FROM labelled

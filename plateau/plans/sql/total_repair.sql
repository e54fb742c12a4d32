WITH true_totals AS (
  SELECT *, best3_squat_kg + best3_bench_kg + best3_deadlift_kg AS lifted,
    coalesce(best3_squat_kg <= 0, false) OR coalesce(best3_bench_kg <= 0, false)
      OR coalesce(best3_deadlift_kg <= 0, false) AS failed
  FROM clean
),
corrected AS (
  SELECT *, CASE WHEN NOT failed THEN lifted END AS corrected_total_kg
  FROM true_totals WHERE failed OR lifted IS NOT NULL
)
SELECT entry_id, lifter_name, year, total_kg, corrected_total_kg, goodlift,
  CASE WHEN corrected_total_kg IS NULL THEN NULL
       WHEN total_kg IS NULL OR total_kg = 0 THEN goodlift
       ELSE goodlift * corrected_total_kg / total_kg END AS corrected_goodlift
FROM corrected
WHERE (total_kg IS NULL) <> (corrected_total_kg IS NULL) OR abs(total_kg - corrected_total_kg) > 0.5

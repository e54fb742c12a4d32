-- Shared definitions for the SQL statements of the cleaning, feature and
-- profiling queries, written for DuckDB over the source tables registered as
-- views under their own names. Each statement file is appended to this list.
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(meet_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
      CASE WHEN CAST(split_part(meet_date, '-', 2) AS INT) BETWEEN 1 AND 12
            AND CAST(split_part(meet_date, '-', 3) AS INT) BETWEEN 1 AND day(last_day(make_date(
                  CAST(split_part(meet_date, '-', 1) AS INT), CAST(split_part(meet_date, '-', 2) AS INT), 1)))
           THEN make_date(CAST(split_part(meet_date, '-', 1) AS INT),
                          CAST(split_part(meet_date, '-', 2) AS INT),
                          CAST(split_part(meet_date, '-', 3) AS INT))
      END
    END AS parsed_date
  FROM meet_entries
),
normalised AS (
  SELECT entry_id,
    lower(regexp_replace(lifter_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS lifter_name,
    parsed_date AS meet_date, CAST(year(parsed_date) AS INT) AS year, sex, age,
    lower(regexp_replace(meet_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS meet_name,
    lower(regexp_replace(federation, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS federation,
    division, bodyweight_kg, weight_class_kg, best3_squat_kg, best3_bench_kg, best3_deadlift_kg,
    lower(regexp_replace(equipment, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS equipment,
    event_type, squat1_kg, squat2_kg, squat3_kg, bench1_kg, bench2_kg, bench3_kg,
    deadlift1_kg, deadlift2_kg, deadlift3_kg, total_kg, goodlift, sanctioned
  FROM parsed
  WHERE lifter_name IS NOT NULL AND parsed_date IS NOT NULL
),
candidates AS (
  SELECT * FROM normalised
  WHERE equipment = 'raw' AND weight_class_kg IS NOT NULL AND sanctioned IS DISTINCT FROM 'No'
),
history AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lifter_name, sex, event_type, meet_date, total_kg, meet_name
      ORDER BY entry_id) AS rn
    FROM candidates)
  WHERE rn = 1
),
full_power AS (
  SELECT * FROM history WHERE event_type = 'SBD'
),
study_full_power AS (
  SELECT * FROM full_power WHERE year BETWEEN 2015 AND 2025
),
binary_clean AS (
  SELECT * FROM study_full_power s
  WHERE sex IN ('F', 'M') AND EXISTS (
    SELECT 1 FROM class_rules r
    WHERE r.sex = s.sex AND r.weight_class_kg = s.weight_class_kg
      AND s.year BETWEEN r.from_year AND r.to_year)
),
clean AS (
  SELECT * FROM binary_clean
  UNION ALL
  SELECT * FROM study_full_power
  WHERE sex = 'Mx' AND weight_class_kg IN (SELECT weight_class_kg FROM binary_clean)
),
first_dates AS (
  SELECT lifter_name, min(meet_date) AS first_date,
         count(*) FILTER (WHERE meet_date < DATE '2015-01-01') AS entries_before_2015
  FROM history GROUP BY lifter_name
),
events0 AS (
  SELECT c.*, f.first_date,
    CAST(datediff('day', f.first_date, c.meet_date) AS INT) AS t,
    (   (coalesce(squat1_kg <= 0, true) AND coalesce(squat2_kg <= 0, true) AND coalesce(squat3_kg <= 0, true) AND coalesce(best3_squat_kg <= 0, true))
     OR (coalesce(bench1_kg <= 0, true) AND coalesce(bench2_kg <= 0, true) AND coalesce(bench3_kg <= 0, true) AND coalesce(best3_bench_kg <= 0, true))
     OR (coalesce(deadlift1_kg <= 0, true) AND coalesce(deadlift2_kg <= 0, true) AND coalesce(deadlift3_kg <= 0, true) AND coalesce(best3_deadlift_kg <= 0, true))
    ) AS bomb,
    CAST((CASE WHEN squat1_kg > 0 THEN 1 ELSE 0 END) + (CASE WHEN squat2_kg > 0 THEN 1 ELSE 0 END)
       + (CASE WHEN squat3_kg > 0 THEN 1 ELSE 0 END) + (CASE WHEN bench1_kg > 0 THEN 1 ELSE 0 END)
       + (CASE WHEN bench2_kg > 0 THEN 1 ELSE 0 END) + (CASE WHEN bench3_kg > 0 THEN 1 ELSE 0 END)
       + (CASE WHEN deadlift1_kg > 0 THEN 1 ELSE 0 END) + (CASE WHEN deadlift2_kg > 0 THEN 1 ELSE 0 END)
       + (CASE WHEN deadlift3_kg > 0 THEN 1 ELSE 0 END) AS INT) AS attempts_raw,
    row_number() OVER (PARTITION BY c.lifter_name ORDER BY c.meet_date, c.entry_id) AS pos
  FROM clean c JOIN first_dates f USING (lifter_name)
),
mean_attempts AS (
  SELECT CAST(round_even(avg(attempts_raw), 0) AS INT) AS m
  FROM events0 WHERE NOT bomb AND attempts_raw > 0
),
seed AS (
  SELECT lifter_name, seed_total, seed_t FROM (
    SELECT h.lifter_name, h.total_kg AS seed_total,
      CAST(datediff('day', f.first_date, h.meet_date) AS INT) AS seed_t,
      row_number() OVER (PARTITION BY h.lifter_name
                         ORDER BY h.total_kg DESC NULLS LAST, h.meet_date, h.entry_id) AS rn
    FROM history h JOIN first_dates f USING (lifter_name)
    WHERE h.meet_date < DATE '2015-01-01'
      AND h.lifter_name IN (SELECT lifter_name FROM clean))
  WHERE rn = 1
),
events1 AS (
  SELECT e.*,
    CASE WHEN NOT bomb AND attempts_raw = 0 THEN (SELECT m FROM mean_attempts) ELSE attempts_raw END AS attempts_made,
    lag(total_kg) OVER w AS prev_total, lag(t) OVER w AS prev_t,
    lag(total_kg, 2) OVER w AS prev2_total, lag(t, 2) OVER w AS prev2_t,
    max(total_kg) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS excl_max,
    max(total_kg) OVER (PARTITION BY lifter_name, year) AS best_total_year,
    s.seed_total, s.seed_t
  FROM events0 e LEFT JOIN seed s USING (lifter_name)
  WINDOW w AS (PARTITION BY lifter_name ORDER BY meet_date, entry_id)
),
events AS (
  SELECT *,
    CASE WHEN t - prev_t <> 0 THEN (total_kg - prev_total) / (t - prev_t) END AS gradient,
    CASE WHEN prev_t - prev2_t <> 0 THEN (prev_total - prev2_total) / (prev_t - prev2_t) END AS prev_gradient,
    CASE WHEN total_kg IS NOT NULL THEN greatest(excl_max, total_kg) END AS running_best,
    CASE WHEN prev_total IS NOT NULL THEN excl_max END AS pb_before,
    greatest(seed_total, CASE WHEN prev_total IS NOT NULL THEN excl_max END) AS seeded_before,
    pos = max(pos) OVER (PARTITION BY lifter_name, year) AS is_last
  FROM events1
),
events2 AS (
  SELECT *,
    CASE WHEN prev_total <> 0 THEN gradient / prev_total END AS pct_gradient,
    CASE WHEN prev2_total <> 0 THEN prev_gradient / prev2_total END AS prev_pct_gradient,
    (pb_before IS NULL OR coalesce(total_kg > pb_before, false)) AS is_pb,
    (seeded_before IS NULL OR coalesce(total_kg > seeded_before, false)) AS is_record
  FROM events
),
events3 AS (
  SELECT *,
    CASE WHEN t - prev_t <> 0 THEN (gradient - prev_gradient) / (t - prev_t) END AS acceleration,
    CASE WHEN t - prev_t <> 0 THEN (pct_gradient - prev_pct_gradient) / (t - prev_t) END AS pct_acceleration
  FROM events2
),
yearly AS (
  SELECT lifter_name, year,
    CAST(count(*) AS INT) AS number_of_meets,
    min(t) AS t_first, max(t) AS t_last,
    arg_min(total_kg, pos) FILTER (WHERE total_kg IS NOT NULL) AS v_first,
    arg_max(total_kg, pos) FILTER (WHERE total_kg IS NOT NULL) AS v_last,
    max(total_kg) AS best_total_year,
    min(t) FILTER (WHERE total_kg = best_total_year) AS t_best,
    max(goodlift) AS best_goodlift_of_year,
    avg(attempts_made) AS average_attempts_made,
    max(attempts_made) AS most_attempts_made,
    min(attempts_made) AS least_attempts_made,
    count(*) FILTER (WHERE bomb) AS bombs,
    max(pos) FILTER (WHERE bomb) AS last_bomb_pos,
    max(pos) AS events_so_far,
    max(t) FILTER (WHERE is_record) AS last_record_t
  FROM events3 GROUP BY lifter_name, year
),
panel_rows AS (
  SELECT y.*, e.sex, e.weight_class_kg, e.age, e.goodlift AS last_goodlift, e.first_date,
    e.attempts_made AS last_meet_attempts_made, e.gradient AS improvement_gradient_two_meets,
    e.pct_gradient AS percentage_improvement_gradient_two_meets,
    e.acceleration AS improvement_acceleration,
    e.pct_acceleration AS improvement_acceleration_for_percentage,
    e.seed_total, e.seed_t,
    CAST(datediff('day', e.first_date, make_date(y.year, 12, 31)) AS INT) AS time_competing_year_end
  FROM yearly y JOIN events3 e ON e.lifter_name = y.lifter_name AND e.year = y.year AND e.is_last
),
panel_features AS (
  SELECT *,
    CAST(sum(bombs) OVER wy AS INT) AS number_of_bomb_outs,
    max(last_bomb_pos) OVER wy AS latest_bomb_pos,
    CASE WHEN last_goodlift IS NOT NULL THEN max(best_goodlift_of_year) OVER wy END AS career_best,
    max(last_record_t) OVER wy AS latest_record_t,
    lag(best_total_year) OVER wy0 AS prev_best_total_year,
    lag(t_best) OVER wy0 AS prev_t_best,
    CAST(number_of_meets - lag(number_of_meets) OVER wy0 AS INT) AS meets_yoy_change,
    CAST(year - min(year) OVER wy + 1 AS INT) AS years_since_first,
    sum(number_of_meets) OVER wy AS cumulative_meets,
    CAST(count(*) OVER wy AS INT) AS active_years,
    avg(number_of_meets) OVER wy AS expanding_mean_meets,
    CASE WHEN lead(year) OVER wy0 = year + 1 THEN 0 ELSE 1 END AS churns
  FROM panel_rows
  WINDOW wy AS (PARTITION BY lifter_name ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wy0 AS (PARTITION BY lifter_name ORDER BY year)
),
federation_counts AS (
  SELECT lifter_name, year, federation, count(*) AS c, min(pos) AS first_pos
  FROM events3 GROUP BY lifter_name, year, federation
),
primary_federation AS (
  SELECT lifter_name, year, federation AS primary_federation FROM (
    SELECT *, row_number() OVER (PARTITION BY lifter_name, year ORDER BY c DESC, first_pos) AS rn
    FROM federation_counts)
  WHERE rn = 1
),
federation_share AS (
  SELECT p.lifter_name, p.year, p.primary_federation,
    CAST(count(*) OVER (PARTITION BY p.year, p.primary_federation) AS DOUBLE)
      / count(*) OVER (PARTITION BY p.year) AS federation_proportion
  FROM primary_federation p
),
panel AS (
  SELECT f.*,
    CASE WHEN t_last - t_first <> 0 THEN (v_last - v_first) / (t_last - t_first) END AS improvement_gradient_within_year,
    CASE WHEN t_best - prev_t_best <> 0 THEN (best_total_year - prev_best_total_year) / (t_best - prev_t_best) END
      AS improvement_gradient_between_years,
    CAST(time_competing_year_end - greatest(latest_record_t, seed_t) AS INT) AS time_since_last_pb_year_end,
    CAST(number_of_bomb_outs AS DOUBLE) / events_so_far AS percentage_bomb_outs,
    CAST(CASE WHEN latest_bomb_pos IS NULL THEN 999 ELSE least(events_so_far - latest_bomb_pos, 999) END AS INT)
      AS meets_since_last_bomb_out,
    CASE WHEN career_best <> 0 THEN best_goodlift_of_year / career_best END AS goodlift_vs_career_best,
    CAST(cumulative_meets AS DOUBLE) / years_since_first AS avg_meets_per_year,
    CASE sex WHEN 'F' THEN 0 WHEN 'M' THEN 1 WHEN 'Mx' THEN 2 END AS sex_code,
    CASE WHEN year IN (2019, 2020) THEN 1 ELSE 0 END AS covid_affected,
    s.primary_federation, s.federation_proportion
  FROM panel_features f JOIN federation_share s USING (lifter_name, year)
),
panel2 AS (
  SELECT *,
    CASE WHEN v_first <> 0 THEN improvement_gradient_within_year / v_first END
      AS percentage_improvement_gradient_within_year,
    CASE WHEN prev_best_total_year <> 0 THEN improvement_gradient_between_years / prev_best_total_year END
      AS percentage_improvement_gradient_between_years,
    CASE WHEN number_of_meets < avg_meets_per_year THEN 1 ELSE 0 END AS below_avg_meets
  FROM panel
),
churn_labels AS (
  SELECT * FROM panel2 WHERE year < (SELECT max(year) FROM clean)
),
class_codes AS (
  SELECT sex, year, class_value,
    (dense_rank() OVER (PARTITION BY sex, year ORDER BY class_value) - 1)
      / CASE WHEN count(*) OVER (PARTITION BY sex, year) - 1 <> 0
             THEN count(*) OVER (PARTITION BY sex, year) - 1 END AS weight_class_code
  FROM (SELECT DISTINCT sex, year,
          CASE WHEN weight_class_kg LIKE '%+'
               THEN TRY_CAST(rtrim(weight_class_kg, '+') AS DOUBLE) + 0.5
               ELSE TRY_CAST(weight_class_kg AS DOUBLE) END AS class_value
        FROM churn_labels)
),
coded AS (
  SELECT l.*, c.class_value, c.weight_class_code
  FROM (SELECT *, CASE WHEN weight_class_kg LIKE '%+'
                       THEN TRY_CAST(rtrim(weight_class_kg, '+') AS DOUBLE) + 0.5
                       ELSE TRY_CAST(weight_class_kg AS DOUBLE) END AS class_value_l
        FROM churn_labels) l
  JOIN class_codes c ON c.sex = l.sex AND c.year = l.year AND c.class_value = l.class_value_l
),
labelled AS (
  SELECT * FROM coded WHERE weight_class_code IS NOT NULL
),
training AS (
  SELECT * FROM labelled WHERE year <= 2022
)

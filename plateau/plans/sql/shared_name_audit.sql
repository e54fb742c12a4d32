WITH meets AS (
  SELECT lifter_name, max(n) AS max_meets_one_day FROM (
    SELECT lifter_name, meet_date, count(DISTINCT meet_name) AS n FROM history GROUP BY 1, 2)
  GROUP BY 1),
names AS (
  SELECT lifter_name, count(*) AS entries,
    count(*) FILTER (WHERE sex = 'F') > 0 AND count(*) FILTER (WHERE sex = 'M') > 0 AS both_sexes,
    max(year - age) FILTER (WHERE age > 0 AND NOT isnan(age))
      - min(year - age) FILTER (WHERE age > 0 AND NOT isnan(age)) AS birth_year_span
  FROM history GROUP BY 1),
years AS (SELECT lifter_name, count(DISTINCT year) AS panel_years FROM clean GROUP BY 1)
SELECT lifter_name, entries, both_sexes, max_meets_one_day, birth_year_span,
  coalesce(panel_years, 0) AS panel_years
FROM names JOIN meets USING (lifter_name) LEFT JOIN years USING (lifter_name)
WHERE both_sexes OR max_meets_one_day > 1 OR birth_year_span > 2

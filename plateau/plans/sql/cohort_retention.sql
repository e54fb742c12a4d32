WITH firsts AS (SELECT lifter_name, min(year) AS cohort_year FROM panel2 GROUP BY lifter_name),
counts AS (
  SELECT f.cohort_year, p.year - f.cohort_year AS years_after, count(*) AS active
  FROM panel2 p JOIN firsts f USING (lifter_name) GROUP BY 1, 2)
SELECT c.cohort_year, c.years_after, s.active AS cohort_size, c.active,
  CAST(c.active AS DOUBLE) / s.active AS retention
FROM counts c JOIN counts s ON s.cohort_year = c.cohort_year AND s.years_after = 0

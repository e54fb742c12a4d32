WITH tuning AS (SELECT year FROM labelled WHERE year <= 2023),
years AS (SELECT DISTINCT year FROM tuning)
SELECT y.year AS validation_year, (SELECT min(year) FROM tuning) AS train_first_year,
  (SELECT max(year) FROM years p WHERE p.year < y.year) AS train_last_year,
  (SELECT count(*) FROM tuning t WHERE t.year < y.year) AS train_rows,
  (SELECT count(*) FROM tuning t WHERE t.year = y.year) AS validation_rows
FROM years y WHERE y.year > (SELECT min(year) FROM tuning)

SELECT band_lower, band_upper, count(*) AS rows, avg(churns) AS churn_rate FROM (
  SELECT churns, time_competing_year_end / 365.0 AS tenure FROM training) x
JOIN (VALUES (0, 1), (1, 3), (3, 5), (5, 10), (10, 15), (15, NULL)) b(band_lower, band_upper)
  ON x.tenure > b.band_lower AND (b.band_upper IS NULL OR x.tenure <= b.band_upper)
GROUP BY band_lower, band_upper

WITH binned AS (
  SELECT CAST(floor(CASE WHEN avg_meets_per_year > 10 THEN 10 ELSE avg_meets_per_year END) AS INT) AS bin
  FROM training WHERE avg_meets_per_year >= 1)
SELECT CAST(g.b AS INT) AS bin, count(x.bin) AS rows
FROM range(1, (SELECT max(bin) FROM binned) + 1) g(b) LEFT JOIN binned x ON x.bin = g.b GROUP BY g.b

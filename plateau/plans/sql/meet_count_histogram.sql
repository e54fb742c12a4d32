SELECT CAST(g.n AS INT) AS number_of_meets, count(t.number_of_meets) AS rows
FROM range(1, (SELECT max(number_of_meets) FROM training) + 1) g(n)
LEFT JOIN training t ON t.number_of_meets = g.n GROUP BY g.n

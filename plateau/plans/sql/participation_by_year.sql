SELECT sex, year, count(*) AS entries FROM full_power GROUP BY sex, year

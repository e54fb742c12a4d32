SELECT number_of_meets, count(*) AS rows, avg(churns) AS churn_rate FROM training GROUP BY number_of_meets

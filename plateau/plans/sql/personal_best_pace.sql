SELECT entry_id, lifter_name, meet_date, total_kg,
  CAST(pos - lag(pos) OVER w AS INT) AS meets_since_previous_pb,
  CAST(datediff('day', lag(meet_date) OVER w, meet_date) AS INT) AS days_since_previous_pb
FROM events3 WHERE is_pb
WINDOW w AS (PARTITION BY lifter_name ORDER BY pos)

SELECT entry_id, kept_entry_id, copies FROM (
  SELECT entry_id,
    min(entry_id) OVER k AS kept_entry_id, count(*) OVER k AS copies
  FROM candidates
  WINDOW k AS (PARTITION BY lifter_name, sex, event_type, meet_date, total_kg, meet_name))
WHERE entry_id <> kept_entry_id

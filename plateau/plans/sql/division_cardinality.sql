SELECT count(DISTINCT division) AS distinct_divisions, count(*) AS rows,
  count(*) FILTER (WHERE division IS NULL) AS null_divisions FROM meet_entries

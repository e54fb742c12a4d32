SELECT lifter_name, first_date, entries_before_2015 FROM first_dates
WHERE lifter_name IN (SELECT lifter_name FROM clean)

SELECT lifter_name, year, meets_yoy_change, years_since_first, avg_meets_per_year, below_avg_meets FROM panel2

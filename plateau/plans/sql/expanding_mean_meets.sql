SELECT lifter_name, year, active_years, expanding_mean_meets FROM panel2

SELECT lifter_name, year, best_goodlift_of_year, career_best, goodlift_vs_career_best FROM panel2

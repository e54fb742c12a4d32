SELECT lifter_name, year, time_since_last_pb_year_end, best_goodlift_of_year,
  improvement_gradient_within_year, age, avg_meets_per_year, sex_code, churns FROM labelled

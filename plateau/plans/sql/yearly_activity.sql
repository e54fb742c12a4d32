SELECT lifter_name, year, number_of_meets, time_competing_year_end, sex, weight_class_kg, age,
  sex_code, covid_affected FROM panel2

SELECT lifter_name, year, best_total_year, t_best, improvement_gradient_between_years,
  percentage_improvement_gradient_between_years FROM panel2

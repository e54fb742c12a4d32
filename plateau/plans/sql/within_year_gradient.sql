SELECT lifter_name, year, improvement_gradient_within_year, percentage_improvement_gradient_within_year FROM panel2

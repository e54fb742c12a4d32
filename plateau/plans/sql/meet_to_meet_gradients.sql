SELECT entry_id, lifter_name, year, gradient, pct_gradient, acceleration, pct_acceleration FROM events3

SELECT lifter_name, year, last_meet_attempts_made, average_attempts_made, most_attempts_made, least_attempts_made FROM panel2

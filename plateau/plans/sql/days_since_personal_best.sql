SELECT lifter_name, year, time_since_last_pb_year_end FROM panel2

SELECT lifter_name, year, number_of_bomb_outs, percentage_bomb_outs, meets_since_last_bomb_out FROM panel2

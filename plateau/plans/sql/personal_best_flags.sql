SELECT entry_id, lifter_name, running_best, is_pb FROM events3

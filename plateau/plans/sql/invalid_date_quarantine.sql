SELECT entry_id, meet_date FROM parsed WHERE parsed_date IS NULL

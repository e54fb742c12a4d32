SELECT lifter_name, seed_total, seed_t FROM seed

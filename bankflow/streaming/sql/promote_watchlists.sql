SELECT * EXCLUDE (loaded_at) FROM raw_watchlists

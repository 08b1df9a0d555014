SELECT * EXCLUDE (landed_at) FROM converted_landings

SELECT * FROM landing_winners QUALIFY landed_at = max(landed_at) OVER (PARTITION BY station_id, obs_date, element)

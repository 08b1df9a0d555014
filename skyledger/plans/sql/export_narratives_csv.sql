SELECT station_id, obs_date, narrative, model_name, generated_at FROM narratives

SELECT d.* FROM build_daily_weather d JOIN batch_plan USING (station_id, obs_date) WHERE batch_id = 0

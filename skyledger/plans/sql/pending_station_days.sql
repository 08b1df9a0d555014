SELECT station_id, obs_date, city FROM build_daily_weather ANTI JOIN narratives USING (station_id, obs_date)

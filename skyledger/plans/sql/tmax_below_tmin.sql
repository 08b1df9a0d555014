SELECT station_id, obs_date, tmax, tmin FROM build_daily_weather WHERE tmax < tmin

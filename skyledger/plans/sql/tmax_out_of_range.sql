SELECT station_id, obs_date, city, tmax FROM build_daily_weather WHERE tmax NOT BETWEEN -60 AND 50

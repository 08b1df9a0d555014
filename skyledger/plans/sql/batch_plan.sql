SELECT station_id, obs_date, n // 25 AS batch_id, (n % 25 + 1)::INTEGER AS batch_position
FROM (SELECT *, row_number() OVER (ORDER BY station_id, obs_date) - 1 AS n FROM pending_station_days)

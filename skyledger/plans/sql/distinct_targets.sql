SELECT station_id, min(city) AS city FROM target_stations WHERE station_id IS NOT NULL GROUP BY station_id

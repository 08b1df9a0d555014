SELECT city, station_name, latitude, longitude, elevation_m, station_id
FROM distinct_targets
LEFT JOIN station_directory USING (station_id)

SELECT
    station_id,
    count(*) AS row_count,
    count(DISTINCT (latitude, longitude, elevation_m, state, station_name, wmo_id)) AS variants
FROM stage_stations
WHERE station_id IS NOT NULL
GROUP BY station_id
HAVING count(*) > 1

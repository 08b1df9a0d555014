SELECT
    station_id, station_name, latitude, longitude, elevation_m,
    station_id[1:2] AS country_code,
    (SELECT min(c.country_name) FROM stage_countries c WHERE c.country_code = s.station_id[1:2]) AS country_name,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS located
FROM stage_stations s
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY station_name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, elevation_m NULLS LAST
) = 1

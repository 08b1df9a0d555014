-- The haversine distance of any two located stations less than a degree of latitude apart.
SELECT
    a.station_id,
    b.station_id AS other_id,
    round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))))::INTEGER AS distance_m
FROM station_directory a
JOIN station_directory b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
WHERE a.located AND b.located AND a.station_id <> b.station_id

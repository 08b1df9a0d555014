SELECT
    station_id,
    CASE WHEN regexp_full_match(latitude, '[-+.0-9eE]+') THEN try_cast(latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[-+.0-9eE]+') THEN try_cast(longitude AS DOUBLE) END AS longitude,
    CASE
        WHEN regexp_full_match(elevation, '[-+.0-9eE]+') THEN nullif(try_cast(elevation AS DOUBLE), -999.9)
    END AS elevation_m,
    state,
    station_name,
    wmo_id
FROM load_station_file

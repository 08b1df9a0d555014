SELECT 'obs_id_not_null' AS test_name, station_id, obs_date, element, value
FROM stage_observations WHERE station_id IS NULL
UNION ALL
SELECT 'obs_element_not_null', station_id, obs_date, element, value
FROM stage_observations WHERE element IS NULL
UNION ALL
SELECT 'obs_value_range', station_id, obs_date, element, value
FROM stage_observations WHERE element IN ('TMAX', 'TMIN') AND value < -9998

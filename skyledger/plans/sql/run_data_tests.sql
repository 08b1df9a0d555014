WITH counts(test_name, failures) AS (
    SELECT 'obs_id_not_null', count(*) - count(station_id) FROM stage_observations
    UNION ALL SELECT 'obs_date_not_null', count(*) - count(obs_date) FROM stage_observations
    UNION ALL SELECT 'obs_element_not_null', count(*) - count(element) FROM stage_observations
    UNION ALL SELECT 'obs_value_range', count(*) FROM failing_observation_rows WHERE test_name = 'obs_value_range'
    UNION ALL SELECT 'stations_id_not_null', count(*) - count(station_id) FROM stage_stations
    UNION ALL SELECT 'stations_id_unique', count(*) FROM duplicate_stations
    UNION ALL SELECT 'inventory_id_not_null', count(*) - count(station_id) FROM stage_inventory
    UNION ALL SELECT 'daily_id_not_null', count(*) - count(station_id) FROM build_daily_weather
    UNION ALL SELECT 'daily_date_not_null', count(*) - count(obs_date) FROM build_daily_weather
    UNION ALL SELECT 'daily_key_unique', count(*)
        FROM (SELECT 1 FROM build_daily_weather GROUP BY station_id, obs_date HAVING count(*) > 1)
    UNION ALL SELECT 'daily_tmax_range', count(*) FROM tmax_out_of_range
    UNION ALL SELECT 'daily_tmax_gte_tmin', count(*) FROM tmax_below_tmin
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts

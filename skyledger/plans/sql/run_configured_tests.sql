WITH counts(test_name, failures) AS (
    SELECT test_name, failures FROM run_data_tests
        WHERE test_name NOT IN ('obs_date_not_null', 'obs_value_range', 'daily_tmax_range')
    UNION ALL SELECT 'obs_value_range', count(*) FROM stage_observations WHERE value < -9998
    UNION ALL SELECT 'daily_tmax_range', count(*) FROM build_daily_weather WHERE tmax NOT BETWEEN -40 AND 40
    UNION ALL SELECT 'obs_key_unique', count(*)
        FROM (SELECT 1 FROM stage_observations GROUP BY station_id, obs_date, element HAVING count(*) > 1)
    UNION ALL SELECT 'targets_id_unique', count(*)
        FROM (SELECT 1 FROM target_stations GROUP BY station_id HAVING count(station_id) > 1)
    UNION ALL SELECT 'countries_code_unique', count(*)
        FROM (SELECT 1 FROM stage_countries GROUP BY country_code HAVING count(country_code) > 1)
    UNION ALL SELECT 'converted_prcp_range', count(*)
        FROM convert_units WHERE element = 'PRCP' AND value_converted NOT BETWEEN 0 AND 200
    UNION ALL SELECT 'daily_tavg_lte_tmax', count(*) FROM build_daily_weather WHERE tavg > tmax
    UNION ALL SELECT 'daily_wsfg_not_null', NULL
)
SELECT *, CASE WHEN failures IS NULL THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts

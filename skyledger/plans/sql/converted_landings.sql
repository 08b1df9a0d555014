SELECT
    station_id, obs_date, element,
    value::DOUBLE / scale_divisor AS value_converted,
    mflag = 'T' AS is_trace,
    unit,
    landed_at
FROM window_observations
JOIN element_config USING (element)
WHERE passed_qa AND station_id IN (SELECT station_id FROM target_stations)

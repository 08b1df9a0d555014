SELECT
    station_id, obs_date, element,
    p.value AS published_value,
    l.value AS latest_value,
    l.landed_at AS corrected_at,
    CASE WHEN l.qflag IS NOT NULL THEN 'flagged' WHEN l.value IS NULL THEN 'withdrawn' ELSE 'lowered' END AS correction
FROM passed_day_values p
JOIN latest_observations l USING (station_id, obs_date, element)
WHERE station_id IN (SELECT station_id FROM target_stations)
    AND element IN (SELECT element FROM element_config)
    AND (l.qflag IS NOT NULL OR l.value IS DISTINCT FROM p.value)

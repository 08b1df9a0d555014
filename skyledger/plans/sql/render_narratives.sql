WITH sentences AS (
    SELECT
        station_id, obs_date, element,
        ' ' || description || ': '
            || coalesce(value_converted::DECIMAL(18, 6)::DECIMAL(18, 1) || ' ' || unit, 'unavailable')
            || CASE WHEN is_trace THEN ' (trace).' ELSE '.' END AS sentence
    FROM absence_classes
    JOIN element_config USING (element)
    WHERE absence_class <> 'never_reported'
)
SELECT
    station_id,
    obs_date,
    station_id || ' on ' || obs_date || '.' || coalesce(string_agg(sentence, '' ORDER BY element), '') AS narrative
FROM build_daily_weather
LEFT JOIN sentences USING (station_id, obs_date)
GROUP BY station_id, obs_date

WITH cells AS (SELECT * FROM absence_classes JOIN element_config USING (element)),
judged AS (
    SELECT station_id, obs_date, place, number, coalesce(min(abs(number - value_converted)) < 0.051, false) AS matched
    FROM narrative_mentions
    LEFT JOIN cells USING (station_id, obs_date, unit)
    GROUP BY station_id, obs_date, place, number
)
SELECT
    station_id,
    obs_date,
    count(place)::INTEGER AS mentions,
    coalesce(list(number ORDER BY place) FILTER (NOT matched), []) AS unmatched,
    CASE
        WHEN count(d.station_id) = 0 THEN 'no_source'
        WHEN count(place) = 0 THEN 'no_numbers'
        WHEN bool_and(matched) THEN 'ok'
        ELSE 'divergent'
    END AS status
FROM narratives
LEFT JOIN judged USING (station_id, obs_date)
LEFT JOIN build_daily_weather d USING (station_id, obs_date)
GROUP BY station_id, obs_date

WITH cells AS (
    SELECT station_id, obs_date, unnest((SELECT list(DISTINCT element) FROM station_elements)) AS element
    FROM (SELECT DISTINCT station_id, obs_date FROM convert_units)
)
SELECT
    station_id, obs_date, element,
    max(value_converted) AS value_converted,
    bool_or(is_trace) AS is_trace,
    CASE
        WHEN count(expected) = 0 THEN 'never_reported'
        WHEN count(value_converted) = 0 THEN 'unavailable'
        ELSE 'present'
    END AS absence_class
FROM cells
LEFT JOIN convert_units USING (station_id, obs_date, element)
LEFT JOIN (SELECT *, true AS expected FROM station_elements) USING (station_id, element)
GROUP BY station_id, obs_date, element

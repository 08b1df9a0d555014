WITH readings AS (
    SELECT
        station_id, element,
        station_id || obs_date AS station_day,
        count(DISTINCT element) OVER (PARTITION BY station_id, obs_date) AS day_elements,
        count(DISTINCT element) OVER (PARTITION BY station_id) AS elements
    FROM convert_units
)
SELECT
    element,
    count(station_id) AS rows_lost,
    count(DISTINCT station_day) AS days_touched,
    count(DISTINCT station_day) FILTER (day_elements = 1) AS days_lost,
    count(DISTINCT station_id) FILTER (elements = 1) AS stations_lost
FROM element_config
LEFT JOIN readings USING (element)
GROUP BY element

WITH stations AS (
    SELECT station_id, element, count(*) AS days, median(value::DOUBLE) AS station_median
    FROM passed_day_values
    WHERE element IN ('WSFG', 'AWND', 'PRCP', 'SNOW') AND value > 0
    GROUP BY ALL
    HAVING count(*) >= 20
),
compared AS (SELECT *, median(station_median) OVER (PARTITION BY element) AS peer_median FROM stations)
SELECT
    *,
    CASE
        WHEN station_median >= 3 * peer_median THEN 'high'
        WHEN peer_median >= 3 * station_median THEN 'low'
        ELSE 'ok'
    END AS verdict
FROM compared

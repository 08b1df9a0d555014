WITH days AS (
    SELECT station_id, obs_date, lower(element) AS metric, max(value_converted) AS value
    FROM convert_units
    WHERE element IN ('TMAX', 'TMIN') AND value_converted IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.station_id, d.obs_date, d.metric, b.value AS day_before, d.value, a.value AS day_after,
    CASE WHEN d.value > b.value THEN 'spike' ELSE 'dip' END AS kind
FROM days d
JOIN days b ON b.station_id = d.station_id AND b.metric = d.metric AND b.obs_date = d.obs_date - 1
JOIN days a ON a.station_id = d.station_id AND a.metric = d.metric AND a.obs_date = d.obs_date + 1
WHERE round(d.value - greatest(a.value, b.value), 6) >= 25 OR round(least(a.value, b.value) - d.value, 6) >= 25

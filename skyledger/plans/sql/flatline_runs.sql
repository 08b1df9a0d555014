WITH days AS (
    SELECT station_id, element, obs_date, max(value_converted) AS level
    FROM convert_units
    WHERE element IN ('TMAX', 'TMIN') AND value_converted IS NOT NULL
    GROUP BY ALL
),
breaks AS (
    SELECT *, (level = lag(level) OVER series AND obs_date - 1 = lag(obs_date) OVER series) IS NOT TRUE AS starts
    FROM days
    WINDOW series AS (PARTITION BY station_id, element ORDER BY obs_date)
),
runs AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS run FROM breaks)
SELECT
    station_id,
    element,
    min(obs_date) AS run_start,
    max(obs_date) AS run_end,
    count(*)::INTEGER AS run_days,
    min(level) AS stuck_value
FROM runs
GROUP BY station_id, element, run
HAVING count(*) >= 7

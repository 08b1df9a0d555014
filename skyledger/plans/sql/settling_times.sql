WITH deciding AS (
    SELECT *
    FROM converted_landings
    WHERE value_converted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY value_converted DESC, landed_at) = 1
),
days AS (SELECT station_id, max(landed_at::DATE - obs_date)::INTEGER AS wait FROM deciding GROUP BY station_id, obs_date)
SELECT
    station_id,
    count(*) AS days,
    quantile_disc(wait, 0.5) AS median_wait_days,
    quantile_disc(wait, 0.95) AS p95_wait_days,
    max(wait) AS longest_wait_days
FROM days
GROUP BY station_id

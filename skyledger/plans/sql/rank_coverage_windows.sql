WITH days AS (
    SELECT DISTINCT station_id, obs_date
    FROM typed_observations
    JOIN distinct_targets USING (station_id)
    JOIN element_config USING (element)
    WHERE passed_qa AND obs_date IS NOT NULL
),
starts AS (
    SELECT unnest(generate_series(min(obs_date), max(obs_date) - 730, INTERVAL 1 DAY))::DATE AS start_date FROM days
),
stations AS (
    SELECT start_date, count(obs_date) AS inside
    FROM starts
    LEFT JOIN days ON obs_date BETWEEN start_date AND start_date + 730
    WHERE day(start_date) = 1
    GROUP BY start_date, station_id
),
spans AS (
    SELECT
        start_date,
        start_date + 730 AS end_date,
        sum(inside)::BIGINT AS station_days,
        count(*) FILTER (inside >= 724) AS covered_stations,
        count(*) FILTER (inside = 731) AS complete_stations
    FROM stations
    GROUP BY start_date
)
SELECT *, (row_number() OVER (ORDER BY covered_stations DESC, station_days DESC, start_date DESC))::INTEGER AS window_rank
FROM spans

WITH numbered AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INTEGER AS run
    FROM missing_days
)
SELECT
    station_id,
    min(obs_date) AS gap_start,
    max(obs_date) AS gap_end,
    count(*)::INTEGER AS gap_days,
    CASE
        WHEN count(*) = 731 THEN 'whole'
        WHEN min(obs_date) = DATE '2022-04-01' THEN 'leading'
        WHEN max(obs_date) = DATE '2024-03-31' THEN 'trailing'
        ELSE 'inner'
    END AS kind
FROM numbered
GROUP BY station_id, run

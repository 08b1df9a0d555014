SELECT
    station_id,
    element,
    date_trunc('month', obs_date)::DATE AS observation_month,
    qflag,
    count(*) AS flagged_rows,
    max(landed_at) AS last_landed_at
FROM window_observations
WHERE qflag IS NOT NULL
GROUP BY ALL

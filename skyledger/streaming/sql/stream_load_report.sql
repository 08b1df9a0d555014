SELECT
    landed_at::DATE AS landing_date,
    count(*) AS row_count,
    count(*) - count(obs_date) AS unreadable_dates,
    count(qflag) AS flagged_rows,
    count(*) FILTER (landed_at::DATE - obs_date > 30) AS late_rows,
    max(landed_at::DATE - obs_date)::INTEGER AS max_delay_days
FROM typed_observations
GROUP BY landed_at::DATE

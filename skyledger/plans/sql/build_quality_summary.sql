SELECT station_id, element, date_trunc('month', obs_date)::DATE AS observation_month, qflag, count(*) AS flagged_rows
FROM stage_observations
WHERE qflag IS NOT NULL
GROUP BY ALL

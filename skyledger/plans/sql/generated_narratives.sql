-- The narrative table after the logged answers are added, less the times of writing.
SELECT station_id, obs_date, narrative, model_name, false AS is_new FROM narratives
UNION ALL
SELECT station_id, obs_date, narrative, model_name, true
FROM accepted_answers
JOIN pending_station_days USING (station_id, obs_date)

SELECT station_id, obs_date, narrative, model_name, NULL::BIGINT AS call_id FROM narratives
UNION ALL
SELECT station_id, obs_date, narrative, model_name, call_id
FROM accepted_answers
ANTI JOIN narratives USING (station_id, obs_date)

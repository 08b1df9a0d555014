SELECT station_id, obs_date, element, max(value) AS value
FROM stage_observations
WHERE passed_qa AND station_id IS NOT NULL AND value IS NOT NULL
GROUP BY station_id, obs_date, element

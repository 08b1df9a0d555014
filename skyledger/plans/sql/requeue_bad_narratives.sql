SELECT
    station_id, obs_date, narrative, model_name, generated_at,
    CASE WHEN status = 'no_source' THEN 'orphan' WHEN stale THEN 'stale' WHEN status = 'divergent' THEN status END AS reason
FROM narratives
JOIN validate_narrative_numbers USING (station_id, obs_date)
LEFT JOIN (SELECT DISTINCT station_id, obs_date, true AS stale FROM stale_narratives) USING (station_id, obs_date)
WHERE reason IS NOT NULL

SELECT
    model_name,
    count(*) AS narrative_count,
    count(DISTINCT station_id) AS stations,
    min(generated_at) AS first_at,
    max(generated_at) AS last_at,
    count(*) FILTER (status IN ('ok', 'divergent')) AS checked,
    count(*) FILTER (status = 'divergent') AS divergent,
    divergent / nullif(checked, 0) AS divergent_share
FROM narratives
JOIN validate_narrative_numbers USING (station_id, obs_date)
GROUP BY model_name

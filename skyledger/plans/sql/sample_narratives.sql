SELECT
    station_id, obs_date, model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY sha256(station_id || '|' || obs_date)))::INTEGER AS sample_rank,
    narrative
FROM narratives
QUALIFY sample_rank <= 25

WITH calendar AS (
    SELECT station_id, unnest((SELECT list(obs_date) FROM window_days)) AS obs_date FROM distinct_targets
)
SELECT
    station_id,
    obs_date,
    count(passed_qa) AS staged_rows,
    CASE
        WHEN count(passed_qa) = 0 THEN 'source_gap'
        WHEN count(unit) > 0 THEN 'failed_qa'
        ELSE 'unlisted_elements'
    END AS reason
FROM calendar
ANTI JOIN convert_units USING (station_id, obs_date)
LEFT JOIN stage_observations USING (station_id, obs_date)
LEFT JOIN element_config USING (element)
GROUP BY station_id, obs_date

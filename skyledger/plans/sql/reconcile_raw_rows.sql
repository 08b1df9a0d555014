WITH fates AS (
    SELECT
        station_id,
        CASE
            WHEN obs_date IS NULL THEN 'unreadable_date'
            WHEN obs_date NOT IN (SELECT obs_date FROM window_days) THEN 'outside_window'
            WHEN NOT passed_qa THEN 'failed_qa'
            WHEN (station_id IN (SELECT station_id FROM target_stations)) IS NOT TRUE THEN 'not_target'
            WHEN (element IN (SELECT element FROM element_config)) IS NOT TRUE THEN 'unlisted_element'
            ELSE 'kept'
        END AS fate
    FROM typed_observations
)
SELECT station_id, fate, count(*) AS row_count FROM fates GROUP BY ALL

WITH seen AS (
    SELECT station_id, element, count(*) AS staged_rows, min(obs_date) AS first_day, max(obs_date) AS last_day
    FROM stage_observations
    JOIN distinct_targets USING (station_id)
    JOIN element_config USING (element)
    GROUP BY ALL
)
SELECT station_id, element, 'seen_not_listed' AS mismatch, staged_rows, first_day, last_day
FROM seen ANTI JOIN station_elements USING (station_id, element)
UNION ALL
SELECT station_id, element, 'listed_not_seen', 0, NULL, NULL
FROM station_elements ANTI JOIN seen USING (station_id, element)

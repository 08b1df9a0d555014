WITH passed AS (
    SELECT *, value = min(value) OVER (PARTITION BY station_id, element) AS on_floor
    FROM stage_observations
    WHERE passed_qa AND station_id IS NOT NULL AND element IS NOT NULL AND value IS NOT NULL
)
SELECT
    station_id,
    element,
    count(*) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    count(*) FILTER (on_floor) AS floor_rows,
    count(*) FILTER (on_floor) / count(*) AS floor_share,
    avg(value) / min(scale_divisor) AS mean_converted
FROM passed
LEFT JOIN element_config USING (element)
GROUP BY station_id, element

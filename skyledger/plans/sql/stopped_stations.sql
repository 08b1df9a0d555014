WITH ends AS (
    SELECT station_id, max(obs_date) AS last_day
    FROM typed_observations
    JOIN distinct_targets USING (station_id)
    WHERE obs_date IS NOT NULL
    GROUP BY station_id
),
listed AS (SELECT station_id, max(last_year) AS inventory_last_year FROM stage_inventory GROUP BY station_id)
SELECT
    station_id,
    last_day,
    (max(last_day) OVER () - last_day)::INTEGER AS days_behind,
    count(*) OVER (PARTITION BY last_day) AS stopped_together,
    inventory_last_year,
    coalesce(inventory_last_year = year(last_day), false) AS confirmed
FROM ends
LEFT JOIN listed USING (station_id)
QUALIFY days_behind > 30

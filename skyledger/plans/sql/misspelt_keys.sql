WITH meant AS (
    SELECT
        CASE
            WHEN o.station_id IN (SELECT station_id FROM distinct_targets) THEN o.station_id
            ELSE upper(trim(o.station_id, ' '))
        END AS station_id,
        upper(trim(o.element, ' ')) AS element,
        o.station_id AS sent_station_id,
        o.element AS sent_element,
        obs_date
    FROM stage_observations o
    WHERE passed_qa
)
SELECT * EXCLUDE (obs_date), count(*) AS lost_rows, min(obs_date) AS first_day, max(obs_date) AS last_day
FROM meant
WHERE station_id IN (SELECT station_id FROM distinct_targets)
    AND element IN (SELECT element FROM element_config)
    AND (station_id <> sent_station_id OR element <> sent_element)
GROUP BY ALL

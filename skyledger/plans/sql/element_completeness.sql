WITH calendar AS (
    SELECT *, unnest((SELECT list(obs_date) FROM window_days)) AS obs_date FROM station_elements
),
seen AS (
    SELECT
        station_id, element, obs_date,
        CASE
            WHEN bool_or(passed_qa AND value IS NOT NULL) THEN 'value'
            WHEN bool_or(NOT passed_qa) THEN 'flagged'
        END AS state
    FROM stage_observations
    GROUP BY station_id, element, obs_date
)
SELECT
    station_id,
    element,
    date_trunc('month', obs_date)::DATE AS observation_month,
    (count(*) FILTER (state = 'value'))::INTEGER AS value_days,
    (count(*) FILTER (state = 'flagged'))::INTEGER AS flagged_days,
    (count(*) FILTER (state IS NULL))::INTEGER AS empty_days,
    count(*) FILTER (state = 'value') / count(*) AS completeness
FROM calendar
LEFT JOIN seen USING (station_id, element, obs_date)
GROUP BY ALL

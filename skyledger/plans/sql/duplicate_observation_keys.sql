SELECT
    station_id, obs_date, element,
    count(*) AS row_count,
    count(qflag) AS flagged_rows,
    count(DISTINCT value) AS distinct_values,
    min(value) AS min_value,
    max(value) AS max_value,
    count(DISTINCT value) > 1 AS conflicting
FROM stage_observations
WHERE station_id IS NOT NULL AND element IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

SELECT
    station_id, obs_date, element,
    max(value_converted) FILTER (landed_at <= generated_at) AS value_then,
    max(value_converted) AS value_now,
    first(landed_at ORDER BY value_converted DESC NULLS LAST, landed_at) AS changed_at
FROM narratives
JOIN converted_landings USING (station_id, obs_date)
WHERE generated_at IS NOT NULL
GROUP BY station_id, obs_date, element
HAVING value_then IS DISTINCT FROM value_now

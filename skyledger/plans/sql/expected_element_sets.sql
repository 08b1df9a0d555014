SELECT
    station_id,
    coalesce(list(lower(element) ORDER BY element) FILTER (element IS NOT NULL), []) AS elements,
    count(element)::INTEGER AS element_count
FROM distinct_targets
LEFT JOIN station_elements USING (station_id)
GROUP BY station_id

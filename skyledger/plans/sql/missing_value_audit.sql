SELECT
    element,
    count(*) FILTER (coalesce(trim(raw_value, ' '), '') = '') AS blank_rows,
    count(*) FILTER (raw_number = -9999) AS marker_rows,
    count(*) FILTER (raw_number IS NULL AND trim(raw_value, ' ') <> '') AS unreadable_rows,
    count(*) FILTER (value < -9998) AS surviving_rows,
    count(*) FILTER (value >= -9998) AS usable_rows
FROM window_observations
GROUP BY element

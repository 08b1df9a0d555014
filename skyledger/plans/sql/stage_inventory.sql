SELECT
    nullif(trim(line[1:11], E' \t'), '') AS station_id,
    nullif(trim(line[32:35], E' \t'), '') AS element,
    try_cast(round(try_cast(line[37:40] AS DOUBLE)) AS INTEGER) AS first_year,
    try_cast(round(try_cast(line[42:45] AS DOUBLE)) AS INTEGER) AS last_year
FROM inventory_lines
WHERE trim(line, E' \t') <> ''

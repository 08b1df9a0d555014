SELECT
    nullif(trim(line[1:2], E' \t'), '') AS country_code,
    nullif(trim(line[4:64], E' \t'), '') AS country_name
FROM country_lines
WHERE trim(line, E' \t') <> ''

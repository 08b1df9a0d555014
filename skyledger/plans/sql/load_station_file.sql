SELECT
    nullif(trim(line[1:11], E' \t'), '') AS station_id,
    nullif(trim(line[13:20], E' \t'), '') AS latitude,
    nullif(trim(line[22:30], E' \t'), '') AS longitude,
    nullif(trim(line[32:37], E' \t'), '') AS elevation,
    nullif(trim(line[39:40], E' \t'), '') AS state,
    nullif(trim(line[42:71], E' \t'), '') AS station_name,
    nullif(trim(line[73:75], E' \t'), '') AS gsn_flag,
    nullif(trim(line[77:79], E' \t'), '') AS hcn_crn_flag,
    nullif(trim(line[81:85], E' \t'), '') AS wmo_id
FROM station_lines
WHERE trim(line, E' \t') <> ''

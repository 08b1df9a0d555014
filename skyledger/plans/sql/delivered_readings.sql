-- The raw rows of the delivered files that have no ragged line.
SELECT
    file_path,
    fields[1] AS station_id,
    fields[2] AS observation_date,
    fields[3] AS element,
    fields[4] AS value,
    fields[5] AS m_flag,
    fields[6] AS q_flag,
    fields[7] AS s_flag,
    fields[8] AS observation_time
FROM delivered_fields
QUALIFY bool_and(len(fields) = 8) OVER (PARTITION BY file_path)

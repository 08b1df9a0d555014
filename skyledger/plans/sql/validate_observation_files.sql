SELECT
    file_path,
    count(line_no) AS line_count,
    count(*) FILTER (len(fields) <> 8) AS ragged_lines,
    min(line_no) FILTER (len(fields) <> 8) AS first_ragged_line,
    (arg_min(len(fields), line_no) FILTER (len(fields) <> 8))::INTEGER AS first_ragged_fields,
    CASE WHEN bool_or(len(fields) <> 8) THEN 'refused' ELSE 'accepted' END AS status
FROM (SELECT DISTINCT file_path FROM observation_lines)
LEFT JOIN delivered_fields USING (file_path)
GROUP BY file_path

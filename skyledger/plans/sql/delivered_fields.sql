-- The fields of each non-empty delivered line.
SELECT
    file_path,
    line_no,
    [
        nullif(CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM observation_lines
WHERE line <> ''

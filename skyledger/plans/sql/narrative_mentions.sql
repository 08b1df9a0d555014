-- Each number with a unit in each narrative, for an element list with these three units.
WITH found AS (
    SELECT
        station_id,
        obs_date,
        regexp_extract_all(replace(lower(narrative), chr(8722), '-'), '-?[0-9]+(\.[0-9]+)? ?(celsius|mm|m/s)[a-z]*') AS texts
    FROM narratives
)
SELECT
    station_id, obs_date, place,
    regexp_extract(text, '^[-0-9.]+')::DOUBLE AS number,
    regexp_replace(text, '^[-0-9.]+ ?', '') AS unit
FROM (SELECT *, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM found)
WHERE unit IN ('celsius', 'mm', 'm/s')

WITH sightings AS (
    SELECT station_id, true AS in_catalogue, false AS flagged FROM station_directory
    UNION ALL
    SELECT station_id, false, NOT passed_qa FROM stage_observations WHERE station_id IS NOT NULL
),
ids AS (
    SELECT
        station_id[1:2] AS code,
        bool_or(in_catalogue) AS catalogued,
        count(*) FILTER (NOT in_catalogue) AS staged,
        count(*) FILTER (flagged) AS flagged
    FROM sightings
    GROUP BY station_id
)
SELECT
    code AS country_code,
    (SELECT min(c.country_name) FROM stage_countries c WHERE c.country_code = code) AS country_name,
    count(*) FILTER (catalogued) AS catalogued_stations,
    count(*) FILTER (staged > 0) AS reporting_stations,
    count(*) FILTER (NOT catalogued) AS unknown_stations,
    sum(staged)::BIGINT AS staged_rows,
    sum(flagged)::BIGINT AS flagged_rows
FROM ids
GROUP BY code

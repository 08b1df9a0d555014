WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM station_distances WHERE distance_m <= 2000),
reached(origin, station_id) AS (
    SELECT station_id, station_id FROM station_directory WHERE located
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (station_id)
)
SELECT origin AS station_id, min(reached.station_id) AS group_id, count(*) AS group_size FROM reached GROUP BY origin

WITH counts AS (
    SELECT
        station_id,
        (SELECT count(*) FROM observations o WHERE o.station_id = t.station_id) AS raw_rows,
        (SELECT count(qflag) FROM stage_observations s WHERE s.station_id = t.station_id) AS flagged_rows,
        (SELECT count(*) FROM build_daily_weather d WHERE d.station_id = t.station_id) AS days,
        (SELECT count(*) FROM pending_station_days p WHERE p.station_id = t.station_id) AS new_narratives,
        (SELECT count(*) FROM narratives n WHERE n.station_id = t.station_id) AS old_narratives
    FROM distinct_targets t
)
SELECT * EXCLUDE (old_narratives), new_narratives + old_narratives AS total_narratives FROM counts

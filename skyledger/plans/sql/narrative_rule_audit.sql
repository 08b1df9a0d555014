WITH metrics AS (
    SELECT
        station_id, obs_date, absence_class,
        is_trace IS TRUE AS trace,
        coalesce(min(abs(number - value_converted)) < 0.051, false) AS stated
    FROM absence_classes
    JOIN element_config USING (element)
    LEFT JOIN narrative_mentions USING (station_id, obs_date, unit)
    WHERE absence_class <> 'never_reported'
    GROUP BY station_id, obs_date, element, absence_class, is_trace
),
facts AS (
    SELECT
        station_id,
        obs_date,
        count(*) FILTER (trace) > 0 AS has_trace,
        count(*) FILTER (absence_class = 'unavailable') > 0 AS has_gap,
        count(*) FILTER (absence_class = 'present' AND NOT trace AND NOT stated) > 0 AS omits,
        narrative ILIKE '%trace%' AS says_trace,
        narrative ILIKE '%unavailable%' AS says_gap,
        regexp_matches(replace(narrative, obs_date::VARCHAR, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS other_date
    FROM narratives
    SEMI JOIN convert_units USING (station_id, obs_date)
    LEFT JOIN metrics USING (station_id, obs_date)
    GROUP BY station_id, obs_date, narrative
)
SELECT station_id, obs_date, 'trace_unsaid' AS violation FROM facts WHERE has_trace AND NOT says_trace
UNION ALL SELECT station_id, obs_date, 'trace_invented' FROM facts WHERE says_trace AND NOT has_trace
UNION ALL SELECT station_id, obs_date, 'gap_unsaid' FROM facts WHERE has_gap AND NOT says_gap
UNION ALL SELECT station_id, obs_date, 'gap_invented' FROM facts WHERE says_gap AND NOT has_gap
UNION ALL SELECT station_id, obs_date, 'value_omitted' FROM facts WHERE omits
UNION ALL SELECT station_id, obs_date, 'other_date' FROM facts WHERE other_date

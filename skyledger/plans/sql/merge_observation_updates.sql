WITH typed AS (
    SELECT
        file_path,
        station_id,
        try_strptime(split_part(trim(observation_date, ' '), ' ', 1), ['%Y%m%d', '%Y-%m-%d', '%Y/%m/%d'])::DATE AS obs_date,
        element,
        nullif(try_cast(round(try_cast(value AS DOUBLE)) AS INTEGER), -9999) AS number,
        nullif(trim(m_flag, ' '), '') AS mflag,
        nullif(trim(q_flag, ' '), '') AS qflag,
        nullif(trim(s_flag, ' '), '') AS sflag
    FROM delivered_readings
    WHERE station_id IS NOT NULL AND element IS NOT NULL
),
updates AS (
    SELECT station_id, obs_date, element, number AS value, mflag, qflag, sflag
    FROM typed
    JOIN window_days USING (obs_date)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date, element
        ORDER BY file_path DESC, number DESC NULLS LAST, qflag NULLS FIRST, mflag NULLS FIRST, sflag NULLS FIRST
    ) = 1
)
SELECT
    u.*,
    CASE
        WHEN s.landed_at IS NULL THEN 'inserted'
        WHEN u.value IS DISTINCT FROM s.value OR u.mflag IS DISTINCT FROM s.mflag OR u.qflag IS DISTINCT FROM s.qflag
            THEN 'updated'
        ELSE 'confirmed'
    END AS outcome
FROM updates u
LEFT JOIN latest_observations s USING (station_id, obs_date, element)
UNION ALL
SELECT * EXCLUDE (landed_at), 'untouched'
FROM latest_observations
ANTI JOIN updates USING (station_id, obs_date, element)

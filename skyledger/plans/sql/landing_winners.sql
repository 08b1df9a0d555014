-- The one row that counts for each reading at each of its times of landing.
SELECT station_id, obs_date, element, value, mflag, qflag, sflag, landed_at
FROM window_observations
WHERE station_id IS NOT NULL AND element IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date, element, landed_at
    ORDER BY value DESC NULLS LAST, qflag NULLS FIRST, mflag NULLS FIRST, sflag NULLS FIRST
) = 1

WITH changes AS (
    SELECT *
    FROM landing_winners
    WINDOW history AS (PARTITION BY station_id, obs_date, element ORDER BY landed_at)
    QUALIFY row_number() OVER history = 1
        OR value IS DISTINCT FROM lag(value) OVER history
        OR qflag IS DISTINCT FROM lag(qflag) OVER history
)
SELECT
    station_id, obs_date, element,
    (row_number() OVER history)::INTEGER AS version_no,
    value,
    qflag,
    landed_at AS valid_from,
    lead(landed_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY station_id, obs_date, element ORDER BY landed_at)
QUALIFY count(*) OVER (PARTITION BY station_id, obs_date, element) > 1

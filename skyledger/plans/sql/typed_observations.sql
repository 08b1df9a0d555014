-- Every raw reading typed, whatever its date, with its raw value and its time of landing.
WITH parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(trim(observation_date, ' '), '[0-9]{8}')
                THEN try_strptime(trim(observation_date, ' '), '%Y%m%d')
            WHEN regexp_full_match(
                trim(observation_date, ' '),
                '[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'
            ) THEN try_strptime(replace(split_part(trim(observation_date, ' '), ' ', 1), '/', '-'), '%Y-%m-%d')
        END::DATE AS day,
        CASE
            WHEN regexp_full_match(trim(value, ' '), '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                THEN try_cast(round(try_cast(value AS DOUBLE)) AS INTEGER)
        END AS number
    FROM observations
)
SELECT
    station_id,
    CASE WHEN year(day) >= 1 THEN day END AS obs_date,
    element,
    nullif(number, -9999) AS value,
    nullif(trim(m_flag, ' '), '') AS mflag,
    nullif(trim(q_flag, ' '), '') AS qflag,
    nullif(trim(s_flag, ' '), '') AS sflag,
    coalesce(trim(q_flag, ' '), '') = '' AS passed_qa,
    parsed.value AS raw_value,
    number AS raw_number,
    landed_at
FROM parsed

WITH settled AS (
    SELECT call_id, count(DISTINCT (station_id, obs_date)) AS usable_keys
    FROM classify_response_items
    WHERE verdict IN ('accepted', 'duplicate')
    GROUP BY call_id
),
yields AS (
    SELECT
        model_name,
        count(*) FILTER (error_text IS NULL) AS answered_calls,
        coalesce(sum(usable_keys), 0)::BIGINT AS usable_keys
    FROM narrative_calls
    LEFT JOIN settled USING (call_id)
    GROUP BY model_name
),
known AS (
    SELECT
        *,
        (
            SELECT max(calls - failed_calls)
            FROM model_daily_usage u
            WHERE u.model_name IS NOT DISTINCT FROM y.model_name AND quota_errors > 0
        ) AS daily_quota,
        (SELECT count(*) FROM pending_station_days) AS pending_days
    FROM yields y
)
SELECT
    *,
    (pending_days * answered_calls + usable_keys - 1) // nullif(usable_keys, 0) AS requests_needed,
    (requests_needed + daily_quota - 1) // nullif(daily_quota, 0) AS days_needed
FROM known

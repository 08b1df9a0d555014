WITH sent AS (
    SELECT DISTINCT call_id, called_at, error_text, sent_key.station_id, sent_key.obs_date
    FROM (SELECT *, unnest(sent_keys) AS sent_key FROM narrative_calls)
)
SELECT
    station_id,
    obs_date,
    count(*) AS attempts,
    count(error_text) AS failed_attempts,
    min(called_at) AS first_sent_at,
    max(called_at) AS last_sent_at
FROM sent
ANTI JOIN (SELECT * FROM classify_response_items WHERE verdict = 'accepted') USING (station_id, obs_date)
WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
GROUP BY station_id, obs_date

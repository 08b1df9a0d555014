SELECT
    call_id,
    any_value(len(sent_keys))::INTEGER AS sent,
    count(verdict)::INTEGER AS received,
    (count(*) FILTER (verdict IN ('incomplete', 'unknown_key')))::INTEGER AS discarded,
    (count(*) FILTER (verdict = 'duplicate'))::INTEGER AS duplicates,
    (count(*) FILTER (verdict = 'accepted' AND n.station_id IS NOT NULL))::INTEGER AS already_stored,
    (count(*) FILTER (verdict = 'accepted' AND n.station_id IS NULL))::INTEGER AS inserted,
    CASE WHEN error_text IS NOT NULL THEN 'failed' WHEN received = discarded THEN 'stalled' ELSE 'ok' END AS outcome
FROM narrative_calls
LEFT JOIN classify_response_items i USING (call_id)
LEFT JOIN narratives n ON n.station_id = i.station_id AND n.obs_date::VARCHAR = i.obs_date
GROUP BY call_id, error_text

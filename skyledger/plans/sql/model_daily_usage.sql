SELECT
    model_name,
    called_at::DATE AS call_date,
    count(*) AS calls,
    count(DISTINCT run_id) AS runs,
    sum(len(sent_keys))::BIGINT AS keys_sent,
    count(error_text) AS failed_calls,
    count(*) FILTER (error_text LIKE '429%') AS quota_errors,
    min(called_at) FILTER (error_text LIKE '429%') AS first_quota_error_at
FROM narrative_calls
GROUP BY ALL

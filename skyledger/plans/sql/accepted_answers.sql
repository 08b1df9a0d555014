-- The accepted items that name a real date, with their calls.
SELECT station_id, try_cast(obs_date AS DATE) AS obs_date, narrative, model_name, call_id, called_at
FROM classify_response_items i
JOIN narrative_calls USING (call_id)
WHERE verdict = 'accepted' AND try_cast(i.obs_date AS DATE)::VARCHAR = i.obs_date

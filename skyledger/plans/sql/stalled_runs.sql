WITH calls AS (
    SELECT
        run_id, call_id, called_at, outcome,
        count(*) FILTER (outcome = 'ok') OVER (PARTITION BY run_id ORDER BY called_at, call_id) AS good_so_far
    FROM narrative_calls
    JOIN batch_metrics USING (call_id)
),
streaks AS (
    SELECT
        *,
        count(*) FILTER (outcome = 'stalled') OVER (PARTITION BY run_id, good_so_far ORDER BY called_at, call_id) AS streak
    FROM calls
)
SELECT
    run_id,
    count(*) AS calls,
    count(*) FILTER (outcome = 'failed') AS failed_calls,
    count(*) FILTER (outcome = 'stalled') AS stalled_calls,
    max(streak) AS longest_streak,
    first(call_id ORDER BY called_at, call_id) FILTER (streak = 3) AS abort_call_id
FROM streaks
GROUP BY run_id

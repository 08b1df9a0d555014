WITH answers AS (
    SELECT *, CASE WHEN error_text IS NULL AND json_valid(response_text) THEN response_text END AS answer
    FROM narrative_calls
),
listed AS (SELECT *, CASE WHEN json_type(answer) = 'ARRAY' THEN json_extract(answer, '$[*]') END AS items FROM answers),
counted AS (
    SELECT
        *,
        len(items) - len([
            item FOR item IN items
            IF json_type(item, '$.station_id') = 'VARCHAR'
                AND json_type(item, '$.obs_date') = 'VARCHAR'
                AND json_type(item, '$.narrative') = 'VARCHAR'
        ]) AS bad
    FROM listed
)
SELECT
    call_id,
    model_name,
    CASE
        WHEN error_text IS NOT NULL THEN 'failed'
        WHEN answer IS NULL THEN 'not_json'
        WHEN items IS NULL THEN 'not_array'
        WHEN bad > 0 THEN 'bad_items'
        ELSE 'conforms'
    END AS verdict,
    len(items)::INTEGER AS item_count,
    bad::INTEGER AS bad_item_count
FROM counted

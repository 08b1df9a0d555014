WITH answers AS (
    SELECT *, CASE WHEN json_valid(response_text) THEN json_extract(response_text, '$[*]') END AS items
    FROM narrative_calls
    WHERE error_text IS NULL
),
items AS (
    SELECT
        call_id, called_at, sent_keys,
        generate_subscripts(items, 1)::INTEGER AS item_no,
        unnest(items) ->> 'station_id' AS station_id,
        unnest(items) ->> 'obs_date' AS obs_date,
        unnest(items) ->> 'narrative' AS narrative
    FROM answers
    WHERE len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
),
screened AS (
    SELECT
        *,
        CASE
            WHEN station_id IS NULL OR obs_date IS NULL OR narrative IS NULL THEN 'incomplete'
            WHEN NOT list_contains(sent_keys, {'station_id': station_id, 'obs_date': obs_date}) THEN 'unknown_key'
        END AS defect
    FROM items
)
SELECT
    call_id, item_no, station_id, obs_date, narrative,
    coalesce(defect, CASE WHEN row_number() OVER arrivals = 1 THEN 'accepted' ELSE 'duplicate' END) AS verdict
FROM screened
WINDOW arrivals AS (PARTITION BY station_id, obs_date, defect ORDER BY called_at, call_id, item_no)

WITH sizes AS (
    SELECT
        (SELECT count(*) FROM build_daily_weather) AS daily_rows,
        (SELECT count(*) FROM narratives) AS narrative_rows
)
SELECT *, CASE WHEN daily_rows = narrative_rows THEN 'OK' ELSE 'MISMATCH' END AS parity FROM sizes

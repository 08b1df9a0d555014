SELECT
    station_id,
    landed_at AS silent_since,
    lead(landed_at) OVER (PARTITION BY station_id ORDER BY landed_at) AS resumed_at
FROM (SELECT DISTINCT station_id, landed_at FROM observations)
JOIN distinct_targets USING (station_id)
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM observations)) > silent_since + INTERVAL 840 HOUR

SELECT
    station_id,
    count(*) FILTER (d.obs_date = n.obs_date) AS matched_days,
    count(*) FILTER (n.obs_date IS NULL) AS pending_days,
    count(*) FILTER (d.obs_date IS NULL) AS orphan_narratives,
    min(d.obs_date) FILTER (n.obs_date IS NULL) AS first_pending_day,
    pending_days + orphan_narratives = 0 AS in_sync
FROM build_daily_weather d
FULL JOIN narratives n USING (station_id, obs_date)
GROUP BY station_id

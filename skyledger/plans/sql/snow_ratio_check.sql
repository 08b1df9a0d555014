SELECT
    station_id, obs_date, prcp, snow,
    snow / prcp AS ratio,
    CASE WHEN ratio < 3.162 THEN 'low' WHEN ratio > 31.62 THEN 'high' ELSE 'plausible' END AS verdict
FROM build_daily_weather
WHERE prcp > 0 AND snow > 0

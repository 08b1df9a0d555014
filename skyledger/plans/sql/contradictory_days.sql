SELECT station_id, obs_date, 'mean_outside_extremes' AS contradiction
FROM build_daily_weather
WHERE tavg > tmax OR tavg < tmin
UNION ALL
SELECT station_id, obs_date, 'snow_without_precipitation'
FROM build_daily_weather
WHERE snow > 0 AND prcp = 0 AND prcp_is_trace IS NOT TRUE
UNION ALL
SELECT station_id, obs_date, 'snow_on_warm_day'
FROM build_daily_weather
WHERE snow > 0 AND tmin >= 7
UNION ALL
SELECT d.station_id, d.obs_date, 'depth_grew_without_snow'
FROM build_daily_weather d
JOIN build_daily_weather b ON b.station_id = d.station_id AND b.obs_date = d.obs_date - 1
WHERE d.snwd > b.snwd + b.snow + d.snow + 25

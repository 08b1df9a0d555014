SELECT
    station_id,
    date_trunc('month', obs_date)::DATE AS observation_month,
    count(*)::INTEGER AS days,
    count(tmax)::INTEGER AS tmax_days,
    count(tmin)::INTEGER AS tmin_days,
    count(prcp)::INTEGER AS prcp_days,
    avg(tmax) AS mean_tmax,
    avg(tmin) AS mean_tmin,
    sum(prcp) AS total_prcp,
    sum(snow) AS total_snow,
    (count(*) FILTER (prcp > 0))::INTEGER AS wet_days,
    (count(*) FILTER (prcp_is_trace))::INTEGER AS trace_days,
    (count(*) FILTER (tmin < 0))::INTEGER AS frost_days
FROM build_daily_weather
GROUP BY ALL

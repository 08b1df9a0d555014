SELECT
    city,
    obs_date,
    count(*) AS stations,
    avg(awnd) AS awnd, count(awnd) AS awnd_stations,
    avg(prcp) AS prcp, count(prcp) AS prcp_stations,
    avg(snow) AS snow, count(snow) AS snow_stations,
    avg(snwd) AS snwd, count(snwd) AS snwd_stations,
    avg(tavg) AS tavg, count(tavg) AS tavg_stations,
    avg(tmax) AS tmax, count(tmax) AS tmax_stations,
    avg(tmin) AS tmin, count(tmin) AS tmin_stations
FROM build_daily_weather
WHERE city IS NOT NULL
GROUP BY city, obs_date

SELECT city, count(*) AS days, min(obs_date) AS first_day, max(obs_date) AS last_day
FROM build_daily_weather
GROUP BY city

SELECT * FROM build_daily_weather

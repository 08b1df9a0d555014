SELECT
    own.station_id,
    own.obs_date,
    own.tmax,
    count(*)::INTEGER AS neighbour_count,
    median(other.tmax) AS neighbour_median,
    round(own.tmax - median(other.tmax), 2) AS difference
FROM build_daily_weather own
JOIN station_distances near USING (station_id)
JOIN build_daily_weather other ON other.station_id = near.other_id AND other.obs_date = own.obs_date
WHERE distance_m <= 25000 AND own.tmax IS NOT NULL AND other.tmax IS NOT NULL
GROUP BY own.station_id, own.obs_date, own.tmax
HAVING count(*) >= 2 AND abs(difference) > 8

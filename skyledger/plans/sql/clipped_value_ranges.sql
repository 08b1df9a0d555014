-- With n values of sum s and sum of squares q, x stays if (n x - s)^2 <= 3.5^2 (n q - s^2).
WITH RECURSIVE clipping AS (
    SELECT station_id, element, month(obs_date) AS month_of_year, 0 AS step, count(*) AS days, list(value::HUGEINT) AS kept
    FROM passed_day_values
    WHERE element IN ('TMAX', 'TMIN')
    GROUP BY station_id, element, month(obs_date)
    UNION ALL
    SELECT station_id, element, month_of_year, step + 1, days, remaining
    FROM (
        SELECT *, [x FOR x IN kept IF 4 * (n * x - s) * (n * x - s) <= 49 * (n * q - s * s)] AS remaining
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q FROM clipping)
    )
    WHERE len(remaining) < n
)
SELECT
    station_id,
    element,
    month_of_year::INTEGER AS month_of_year,
    step AS rounds,
    len(kept)::INTEGER AS kept_days,
    (days - len(kept))::INTEGER AS removed_days,
    list_min(kept)::INTEGER AS low_value,
    list_max(kept)::INTEGER AS high_value,
    list_avg(kept) AS mean_value
FROM clipping
QUALIFY step = max(step) OVER (PARTITION BY station_id, element, month_of_year)

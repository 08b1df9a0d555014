SELECT
    year(obs_date)::INTEGER AS obs_year,
    element,
    count(*) AS row_count,
    count(qflag) AS flagged_rows,
    count(value) AS value_count,
    sum(value)::BIGINT AS value_sum,
    min(obs_date) AS first_day,
    max(obs_date) AS last_day
FROM typed_observations
WHERE obs_date IS NOT NULL
GROUP BY ALL

SELECT element, value, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY element))::BIGINT AS element_rows
FROM stage_observations
WHERE element IS NOT NULL AND value IS NOT NULL
GROUP BY element, value
QUALIFY 100 * estimated_rows >= element_rows

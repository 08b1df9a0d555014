WITH offered AS (
    SELECT DISTINCT station_id AS other_id, element, true AS is_offered
    FROM stage_inventory
    WHERE first_year <= 2022 AND last_year >= 2024
)
SELECT
    station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other_id))::INTEGER AS candidate_rank,
    other_id AS candidate_id,
    distance_m
FROM station_distances
JOIN station_elements USING (station_id)
LEFT JOIN offered USING (other_id, element)
WHERE distance_m <= 50000
GROUP BY station_id, other_id, distance_m
HAVING count(is_offered) = count(*)
QUALIFY candidate_rank <= 3

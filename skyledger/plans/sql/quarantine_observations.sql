SELECT
    q.* EXCLUDE (passed_qa),
    (
        SELECT max(p.value)
        FROM stage_observations p
        WHERE p.passed_qa AND p.station_id = q.station_id AND p.obs_date = q.obs_date AND p.element = q.element
    ) AS passed_value
FROM stage_observations q
WHERE NOT q.passed_qa

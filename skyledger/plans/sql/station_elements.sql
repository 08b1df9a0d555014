SELECT DISTINCT station_id, element
FROM stage_inventory
WHERE station_id IN (SELECT station_id FROM target_stations)
    AND element IN (SELECT element FROM element_config)
    AND last_year >= 2022
    AND first_year <= 2024

SELECT DISTINCT * FROM stage_observations WHERE station_id IS NOT NULL AND element IS NOT NULL

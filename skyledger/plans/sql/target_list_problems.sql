WITH entries AS (
    SELECT station_id, count(*) AS list_rows, count(DISTINCT city) AS cities FROM target_stations GROUP BY station_id
),
named AS (SELECT * FROM entries WHERE station_id IS NOT NULL)
SELECT station_id, 'null_id' AS problem, list_rows FROM entries WHERE station_id IS NULL
UNION ALL SELECT station_id, 'repeated', list_rows FROM named WHERE list_rows > 1
UNION ALL SELECT station_id, 'several_cities', list_rows FROM named WHERE cities > 1
UNION ALL SELECT station_id, 'no_city', list_rows FROM named WHERE cities = 0
UNION ALL SELECT station_id, 'not_in_catalogue', list_rows FROM named ANTI JOIN stage_stations USING (station_id)
UNION ALL SELECT station_id, 'no_expected_element', list_rows FROM named ANTI JOIN station_elements USING (station_id)

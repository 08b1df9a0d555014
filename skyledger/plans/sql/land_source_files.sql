WITH wanted AS (
    SELECT 'metadata/stations.txt' AS file_path, count(*) AS records FROM station_lines
    UNION ALL
    SELECT 'metadata/inventory.txt', count(*) FROM inventory_lines
    UNION ALL
    SELECT 'metadata/countries.txt', count(*) FROM country_lines
    UNION ALL
    SELECT 'observations/' || station_id || '.csv.gz', count(landed_at)
    FROM distinct_targets
    LEFT JOIN observations USING (station_id)
    GROUP BY station_id
)
SELECT
    file_path,
    CASE WHEN modified_at IS NULL THEN 'fetch' ELSE 'skip' END AS action,
    CASE WHEN modified_at IS NULL THEN records END AS record_count
FROM wanted
LEFT JOIN landed_files USING (file_path)

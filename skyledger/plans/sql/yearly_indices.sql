WITH history AS (
    SELECT
        station_id,
        obs_date,
        max(value::DOUBLE / scale_divisor) FILTER (element = 'TMAX') AS tmax,
        max(value::DOUBLE / scale_divisor) FILTER (element = 'TMIN') AS tmin,
        max(value::DOUBLE / scale_divisor) FILTER (element = 'PRCP') AS prcp
    FROM typed_observations
    JOIN element_config USING (element)
    WHERE passed_qa AND obs_date IS NOT NULL AND station_id IN (SELECT station_id FROM target_stations)
    GROUP BY ALL
),
days AS (
    SELECT *, year(obs_date)::INTEGER AS obs_year, (tmax + tmin) / 2 AS middle, prcp >= 1 AS wet
    FROM history
    WHERE coalesce(tmax, tmin, prcp) IS NOT NULL
),
numbered AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id, wet ORDER BY obs_date))::INTEGER AS run
    FROM days
),
spells AS (SELECT *, (count(*) OVER (PARTITION BY station_id, obs_year, wet, run))::INTEGER AS spell FROM numbered)
SELECT
    station_id,
    obs_year,
    count(middle)::INTEGER AS temperature_days,
    count(prcp)::INTEGER AS prcp_days,
    (count(*) FILTER (tmin < 0))::INTEGER AS frost_days,
    (count(*) FILTER (tmax < 0))::INTEGER AS ice_days,
    (count(*) FILTER (tmax > 25))::INTEGER AS summer_days,
    (count(*) FILTER (tmin > 20))::INTEGER AS tropical_nights,
    sum(greatest(18 - middle, 0)) FILTER (middle IS NOT NULL) AS heating_degree_days,
    sum(greatest(middle - 18, 0)) FILTER (middle IS NOT NULL) AS cooling_degree_days,
    max(spell) FILTER (NOT wet) AS longest_dry_spell,
    max(spell) FILTER (wet) AS longest_wet_spell,
    count(middle) / max(dayofyear(make_date(obs_year, 12, 31))) AS temperature_completeness,
    count(prcp) / max(dayofyear(make_date(obs_year, 12, 31))) AS prcp_completeness
FROM spells
GROUP BY ALL

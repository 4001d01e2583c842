WITH {{all_manifest}}, {{newest}}, {{silver}}, {{panel}}
SELECT who_region, year,
       count(DISTINCT CASE WHEN death_rate_per_100k IS NOT NULL OR deaths IS NOT NULL THEN country END)::BIGINT AS entities,
       sum(deaths) AS deaths,
       avg(CASE WHEN isfinite(death_rate_per_100k) THEN death_rate_per_100k END) AS death_rate_mean,
       sum(improving)::BIGINT AS improving_rows
FROM gold WHERE NOT is_aggregate_region GROUP BY who_region, year

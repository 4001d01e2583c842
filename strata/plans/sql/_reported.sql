reported AS (
    SELECT dataset_name, country, year, is_aggregate_region, avg(DISTINCT value) AS value FROM silver
    WHERE isfinite(value) GROUP BY dataset_name, country, year, is_aggregate_region
)

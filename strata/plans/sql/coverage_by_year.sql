WITH {{all_manifest}}, {{newest}}, {{silver}}
SELECT dataset_name, year,
       count(DISTINCT country) FILTER (WHERE NOT is_aggregate_region)::BIGINT AS entities,
       count(DISTINCT country) FILTER (WHERE is_aggregate_region)::BIGINT AS aggregates,
       count(*)::BIGINT AS row_count
FROM silver GROUP BY dataset_name, year

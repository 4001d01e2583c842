WITH {{all_manifest}}, {{newest}}, {{silver}}
SELECT dataset_name, country, year, value, is_aggregate_region FROM silver

WITH {{all_manifest}},
chosen AS (SELECT DISTINCT dataset_name, snapshot_id FROM visible_manifest),
{{silver}}
SELECT dataset_name, snapshot_id, country, year, value, is_aggregate_region FROM silver

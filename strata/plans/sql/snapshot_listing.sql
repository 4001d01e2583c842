SELECT dataset_name, snapshot_id, max(modified) AS modified, min(fetched_at) AS fetched_at, count(DISTINCT path)::BIGINT AS files
FROM bronze_manifest GROUP BY dataset_name, snapshot_id

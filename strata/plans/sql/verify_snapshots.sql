WITH paths AS (
    SELECT path, any_value(dataset_name) AS dataset_name, any_value(snapshot_id) AS snapshot_id FROM bronze_manifest GROUP BY path
),
p AS (SELECT paths.*, path IN (SELECT path FROM object_listing) AS present FROM paths)
SELECT path, dataset_name, snapshot_id, present, bool_and(present) OVER (PARTITION BY dataset_name, snapshot_id) AS snapshot_ok FROM p

WITH visible AS (SELECT DISTINCT dataset_name, snapshot_id FROM bronze_manifest),
stored AS (
    SELECT dataset_name, snapshot_id, count(*)::BIGINT AS row_count, count(DISTINCT source_file)::BIGINT AS files
    FROM bronze_rows GROUP BY ALL
),
newest AS (SELECT dataset_name, max(snapshot_id) AS m FROM visible GROUP BY ALL)
SELECT s.dataset_name, s.snapshot_id, s.row_count, s.files, (n.m IS NULL OR s.snapshot_id > n.m) AS shadows
FROM stored s ANTI JOIN visible v USING (dataset_name, snapshot_id) LEFT JOIN newest n USING (dataset_name)

WITH per_path AS (
    SELECT dataset_name, snapshot_id, path, max(record_count) AS c FROM bronze_manifest GROUP BY ALL
),
claimed AS (SELECT dataset_name, snapshot_id, sum(c)::BIGINT AS claimed FROM per_path GROUP BY ALL),
stored AS (SELECT dataset_name, snapshot_id, count(*) AS records FROM bronze_rows GROUP BY ALL)
SELECT dataset_name, snapshot_id, coalesce(records, 0)::BIGINT AS records, claimed
FROM claimed LEFT JOIN stored USING (dataset_name, snapshot_id)

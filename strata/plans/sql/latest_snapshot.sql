WITH snap AS (
    SELECT dataset_name, snapshot_id, max(modified) AS modified FROM bronze_manifest GROUP BY dataset_name, snapshot_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY modified DESC, snapshot_id) AS rn,
           max(snapshot_id) OVER (PARTITION BY dataset_name) AS by_stamp
    FROM snap
)
SELECT dataset_name, snapshot_id, modified, by_stamp, snapshot_id <> by_stamp AS stale FROM ranked WHERE rn = 1

snap AS (
    SELECT dataset_name, snapshot_id, max(modified) AS modified FROM visible_manifest GROUP BY dataset_name, snapshot_id
),
chosen AS (
    SELECT dataset_name, snapshot_id FROM snap
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY modified DESC, snapshot_id) = 1
)

WITH files AS (
    SELECT file_path, any_value(dataset_name) AS dataset_name, regexp_extract(file_path, '/(\d{8}_\d{6})/', 1) AS snapshot_id,
           min(landed_at) AS landed_at
    FROM landed_lines GROUP BY file_path
),
bronze AS (SELECT dataset_name, max(snapshot_id) AS m FROM bronze_manifest GROUP BY dataset_name),
flags AS (
    SELECT f.*, coalesce(f.snapshot_id <= b.m, false) AS older_than_bronze,
           EXISTS (SELECT 1 FROM files g WHERE g.dataset_name = f.dataset_name AND g.snapshot_id > f.snapshot_id
                   AND g.landed_at < f.landed_at) AS out_of_order
    FROM files f LEFT JOIN bronze b USING (dataset_name)
)
SELECT * FROM flags WHERE older_than_bronze OR out_of_order

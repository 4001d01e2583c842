WITH paths AS (
    SELECT path, any_value(dataset_name) AS dataset_name, any_value(snapshot_id) AS snapshot_id, max(record_count) AS claimed
    FROM bronze_manifest GROUP BY path
),
stored AS (SELECT source_file AS path, count(*) AS stored, count(DISTINCT line_no) AS lines FROM bronze_rows GROUP BY source_file),
j AS (
    SELECT path, dataset_name, snapshot_id, claimed::BIGINT AS claimed, coalesce(stored, 0)::BIGINT AS stored,
           coalesce(lines, 0)::BIGINT AS lines
    FROM paths LEFT JOIN stored USING (path)
)
SELECT *, CASE WHEN stored = 0 THEN 'missing' WHEN lines < claimed THEN 'short' WHEN lines > claimed THEN 'extra' ELSE 'ok' END AS status
FROM j

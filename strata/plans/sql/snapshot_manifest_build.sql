WITH {{landed}},
files AS (
    SELECT file_path, any_value(dataset_name) AS dataset_name, min(landed_at) AS landed_at FROM landed_lines GROUP BY file_path
),
counts AS (
    SELECT file_path, count(*) FILTER (WHERE accepted) AS rc, count(*) FILTER (WHERE NOT accepted) AS rj FROM verdict GROUP BY file_path
)
SELECT f.dataset_name, regexp_extract(f.file_path, '/(\d{8}_\d{6})/', 1) AS snapshot_id, f.file_path AS path,
       f.landed_at AS fetched_at, s.source_url, coalesce(c.rc, 0)::BIGINT AS record_count,
       coalesce(c.rj, 0)::BIGINT AS rejected_count, h.cols AS columns
FROM files f LEFT JOIN counts c USING (file_path) LEFT JOIN hdr h USING (file_path)
     LEFT JOIN indicator_sources s ON s.dataset_name = f.dataset_name

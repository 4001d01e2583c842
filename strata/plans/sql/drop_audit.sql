WITH {{all_manifest}}, {{newest}}, {{silver}}
SELECT c.dataset_name, c.snapshot_id, count(a.dataset_name)::BIGINT AS before,
       count(a.dataset_name) FILTER (WHERE a.reason IS NULL)::BIGINT AS after,
       count(*) FILTER (WHERE a.reason IS NOT NULL)::BIGINT AS dropped,
       count(*) FILTER (WHERE a.reason = 'year')::BIGINT AS no_year,
       count(*) FILTER (WHERE a.reason = 'measure')::BIGINT AS no_measure
FROM chosen c LEFT JOIN annotated a USING (dataset_name)
WHERE c.dataset_name IN (SELECT dataset_name FROM indicator_sources)
GROUP BY c.dataset_name, c.snapshot_id

WITH enabled AS (SELECT dataset_name FROM indicator_sources WHERE enabled),
ok AS (SELECT DISTINCT dataset_name FROM landed_lines WHERE line_no = 0)
SELECT count(ok.dataset_name)::BIGINT AS succeeded, count(*)::BIGINT AS total,
       coalesce(list_sort(list(e.dataset_name) FILTER (WHERE ok.dataset_name IS NULL)), []::VARCHAR[]) AS failed
FROM enabled e LEFT JOIN ok USING (dataset_name)

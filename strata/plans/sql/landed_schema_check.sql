WITH h AS (
    SELECT l.file_path, l.dataset_name,
           list_transform(string_split(l.line, ','), lambda f: trim(trim(f, {{ws}}), '"')) AS columns,
           lower(s.measure_column) AS mkey
    FROM landed_lines l LEFT JOIN indicator_sources s USING (dataset_name) WHERE l.line_no = 0
),
n AS (SELECT *, list_transform(columns, lambda c: replace(trim(lower(c), {{ws}}), ' ', '_')) AS normalized FROM h)
SELECT file_path, dataset_name, columns, normalized,
       list_filter(['entity', 'year', mkey], lambda c: c IS NOT NULL AND NOT list_contains(normalized, c)) AS missing
FROM n

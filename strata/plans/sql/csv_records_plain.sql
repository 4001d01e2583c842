WITH {{landed}},
names AS (
    SELECT file_path, list_distinct(cols) AS n, cols FROM hdr
)
SELECT v.file_path, v.line_no, v.dataset_name,
       map(names.n, list_transform(names.n, lambda x: v.fields[len(names.cols) - list_position(list_reverse(names.cols), x) + 1])) AS record
FROM verdict v JOIN names USING (file_path) WHERE v.accepted

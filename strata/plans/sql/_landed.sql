hdr AS (
    SELECT file_path,
           list_transform(string_split(line, ','), lambda f: trim(trim(f, {{ws}}), '"')) AS cols
    FROM landed_lines WHERE line_no = 0
),
body AS (
    SELECT l.file_path, l.line_no, l.dataset_name, l.line, h.cols,
           list_transform(string_split(l.line, ','), lambda f: trim(trim(f, {{ws}}), '"')) AS fields
    FROM landed_lines l JOIN hdr h USING (file_path) WHERE l.line_no > 0
),
verdict AS (
    SELECT *, len(fields) AS field_count, len(cols) AS expected,
           trim(line, {{ws}}) <> '' AND len(fields) = len(cols) AS accepted
    FROM body
)

WITH {{landed}}
SELECT file_path, line_no, field_count::INTEGER AS fields, expected::INTEGER AS expected, line FROM verdict WHERE NOT accepted

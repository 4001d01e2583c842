WITH {{all_manifest}}, {{newest}}, {{silver}}
SELECT dataset_name, snapshot_id, source_file, line_no, reason, year_text, measure_text FROM annotated WHERE reason IS NOT NULL

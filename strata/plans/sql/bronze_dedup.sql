SELECT DISTINCT ON (dataset_name, snapshot_id, source_file, line_no, list_sort(map_entries(record)))
       dataset_name, snapshot_id, source_file, line_no, record
FROM bronze_rows

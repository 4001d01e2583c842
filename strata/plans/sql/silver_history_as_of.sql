WITH visible_manifest AS (
    SELECT * FROM bronze_manifest
    WHERE modified <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND dataset_name = 'malaria_deaths_who'
), {{newest}}, {{silver}}
SELECT dataset_name, snapshot_id, country, year, value, is_aggregate_region FROM silver

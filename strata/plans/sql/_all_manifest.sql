visible_manifest AS (SELECT * FROM bronze_manifest)

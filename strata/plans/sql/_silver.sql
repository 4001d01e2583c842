reg AS (
    SELECT dataset_name, lower(measure_column) AS mkey FROM indicator_sources
),
rec AS (
    SELECT b.dataset_name, b.snapshot_id, b.source_file, b.line_no, reg.mkey,
           list_reverse(list_transform(map_keys(b.record), lambda k: replace(trim(lower(k), {{ws}}), ' ', '_'))) AS ks,
           list_reverse(map_values(b.record)) AS vs
    FROM bronze_rows b JOIN chosen USING (dataset_name, snapshot_id) JOIN reg USING (dataset_name)
),
txt AS (
    SELECT dataset_name, snapshot_id, source_file, line_no,
           vs[list_position(ks, 'entity')] AS entity_text,
           vs[list_position(ks, 'year')] AS year_text,
           vs[list_position(ks, mkey)] AS measure_text,
           list_position(ks, 'entity') IS NOT NULL AND list_position(ks, 'year') IS NOT NULL
               AND list_position(ks, mkey) IS NOT NULL AS has_keys
    FROM rec
),
num AS (
    SELECT *,
           CASE WHEN regexp_matches(lower(trim(year_text, {{ws}})), {{number}})
                THEN TRY_CAST(lower(trim(year_text, {{ws}})) AS DOUBLE) END AS year_num,
           CASE WHEN regexp_matches(lower(trim(measure_text, {{ws}})), {{number}})
                THEN TRY_CAST(lower(trim(measure_text, {{ws}})) AS DOUBLE) END AS value
    FROM txt
),
typed AS (
    SELECT dataset_name, snapshot_id, source_file, line_no, year_text, measure_text,
           coalesce(trim(entity_text, {{ws}}), 'None') AS country,
           CASE WHEN has_keys AND isfinite(year_num) AND year_num = floor(year_num) THEN CAST(year_num AS BIGINT) END AS year,
           CASE WHEN has_keys THEN value END AS value
    FROM num
),
annotated AS (
    SELECT *,
           country IN ('World', 'Africa', 'Asia', 'Europe', 'Americas', 'North America', 'South America',
                       'Oceania', 'Sub-Saharan Africa', 'South Asia', 'East Asia & Pacific',
                       'High-income countries', 'Low-income countries', 'Lower-middle-income countries',
                       'Upper-middle-income countries') AS is_aggregate_region,
           CASE WHEN year IS NULL THEN 'year' WHEN value IS NULL THEN 'measure' END AS reason
    FROM typed
),
silver AS (
    SELECT dataset_name, snapshot_id, country, year, value, is_aggregate_region FROM annotated WHERE reason IS NULL
)

WITH {{all_manifest}}, {{newest}}, {{silver}},
coded AS (
    SELECT a.dataset_name, a.country AS source_country, year, value,
           upper(nullif(trim(vs[list_position(ks, 'code')], {{ws}}), '')) AS code,
           coalesce(trim(vs[list_position(ks, 'entity')], {{ws}}), '') <> '' AS named
    FROM (SELECT * FROM annotated WHERE reason IS NULL) a
    JOIN (SELECT DISTINCT ON (dataset_name, snapshot_id, source_file, line_no) * FROM rec) r
    USING (dataset_name, snapshot_id, source_file, line_no)
),
names AS (
    SELECT dataset_name, code, source_country, count(*) AS n FROM coded WHERE named AND code IS NOT NULL
    GROUP BY dataset_name, code, source_country
),
ambiguous AS (SELECT code FROM names GROUP BY dataset_name, code HAVING count(*) > 1),
common AS (
    SELECT code, source_country AS common FROM names WHERE code NOT IN (FROM ambiguous) GROUP BY code, source_country
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY sum(n) DESC, source_country) = 1
)
SELECT dataset_name, source_country, code, coalesce(common, source_country) AS country, year, value,
       coalesce(common, source_country) IN (SELECT country FROM annotated WHERE is_aggregate_region) AS is_aggregate_region
FROM coded LEFT JOIN common USING (code)

WITH {{all_manifest}}, {{newest}}, {{silver}}, {{panel}}
SELECT count(*)::BIGINT AS row_count, 22::BIGINT AS column_count, count(DISTINCT country)::BIGINT AS countries,
       min(year) AS first_year, max(year) AS last_year
FROM gold

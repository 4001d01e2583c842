WITH {{all_manifest}}, {{newest}}, {{silver}}
SELECT dataset_name, country, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::BIGINT AS years,
       count(*)::BIGINT AS row_count, (max(year) - min(year) + 1 - count(DISTINCT year))::BIGINT AS gaps
FROM silver GROUP BY dataset_name, country

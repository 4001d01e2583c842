WITH {{all_manifest}}, {{newest}}, {{silver}}
SELECT dataset_name, country, year, count(*)::BIGINT AS copies, count(DISTINCT value)::BIGINT AS distinct_values
FROM silver GROUP BY dataset_name, country, year HAVING count(*) > 1

WITH {{all_manifest}}, {{newest}}, {{silver}}, {{reported}},
targets AS (
    SELECT country, year, value AS target FROM reported
    WHERE dataset_name = 'malaria_death_rate' AND NOT is_aggregate_region
),
earlier AS (
    SELECT t.country, t.year, r.dataset_name, arg_max(r.value, r.year) AS value, t.year - max(r.year) AS age
    FROM targets t JOIN reported r ON r.country = t.country AND r.year < t.year
    GROUP BY t.country, t.year, r.dataset_name
),
maps AS (
    SELECT country, year, map(list(dataset_name ORDER BY dataset_name), list(value ORDER BY dataset_name)) AS features,
           map(list(dataset_name ORDER BY dataset_name), list(age ORDER BY dataset_name)) AS ages
    FROM earlier GROUP BY country, year
)
SELECT country, year, target, coalesce(features, MAP {}) AS features, coalesce(ages, MAP {}) AS ages,
       CASE WHEN dense_rank() OVER (ORDER BY year DESC) <= 3 THEN 'test' ELSE 'train' END AS fold
FROM targets LEFT JOIN maps USING (country, year)

WITH {{all_manifest}}, {{newest}}, {{silver}}, {{reported}},
regions AS ({{regions}}),
cells AS (SELECT * FROM reported JOIN regions USING (country)),
latest AS (
    SELECT country, dataset_name, who_region, max(year) AS latest_year,
           arg_max(value, year) AS latest_value, list(year ORDER BY year) AS years, list(value ORDER BY year) AS history
    FROM cells GROUP BY country, dataset_name, who_region
),
ranked AS (
    SELECT country, dataset_name, year AS latest_year,
           count(*) OVER (PARTITION BY dataset_name, who_region, year) AS compared,
           rank() OVER (PARTITION BY dataset_name, who_region, year ORDER BY value DESC) AS place
    FROM cells WHERE NOT is_aggregate_region
),
units AS (SELECT dataset_name, max(unit) AS unit FROM indicator_sources GROUP BY dataset_name)
SELECT country, dataset_name, who_region, unit, latest_year, latest_value, years, history, compared, place
FROM latest LEFT JOIN ranked USING (country, dataset_name, latest_year) LEFT JOIN units USING (dataset_name)

WITH {{all_manifest}}, {{newest}}, {{silver}}, {{panel}},
keys AS (SELECT DISTINCT country, year FROM panel),
prev AS (SELECT country, year, lag(year) OVER (PARTITION BY country ORDER BY year) AS previous_year FROM keys)
SELECT country, year, previous_year, year - previous_year - 1 AS missing FROM prev WHERE previous_year < year - 1

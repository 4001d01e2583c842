WITH {{all_manifest}}, {{newest}}, {{silver}},
cells AS (
    SELECT dataset_name, country, year, avg(DISTINCT value) AS value FROM silver WHERE isfinite(value)
    GROUP BY dataset_name, country, year
),
spans AS (
    SELECT *, lead(year) OVER series AS next_year, lead(value) OVER series AS next_value
    FROM cells WINDOW series AS (PARTITION BY dataset_name, country ORDER BY year)
)
SELECT dataset_name, country, y AS year,
       CASE WHEN y = s.year THEN value
            ELSE value + (next_value - value) * (y - s.year) / (next_year - s.year) END AS value,
       y = s.year AS reported
FROM (SELECT *, unnest(range(year, coalesce(next_year, year + 1))) AS y FROM spans) s

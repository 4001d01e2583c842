WITH {{all_manifest}}, {{newest}}, {{silver}}, {{panel}}
SELECT country, year, death_rate_per_100k_yoy_pct, deaths_yoy_pct, improving FROM gold

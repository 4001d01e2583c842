WITH {{all_manifest}}, {{newest}}, {{silver}}, {{panel}}
SELECT country, year, death_rate_per_100k_rolling3, deaths_rolling3 FROM gold

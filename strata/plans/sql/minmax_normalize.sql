WITH {{all_manifest}}, {{newest}}, {{silver}}, {{panel}}
SELECT country, year, year_normalized FROM gold

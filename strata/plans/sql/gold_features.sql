WITH {{all_manifest}}, {{newest}}, {{silver}}, {{panel}}
SELECT * FROM gold

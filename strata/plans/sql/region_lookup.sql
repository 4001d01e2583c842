WITH {{all_manifest}}, {{newest}}, {{silver}}
{{regions}}

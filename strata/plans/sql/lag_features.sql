WITH {{all_manifest}}, {{newest}}, {{silver}}, {{panel}}
SELECT country, year, death_rate_per_100k_lag1, death_rate_per_100k_lag2, death_rate_per_100k_lag3,
       deaths_lag1, deaths_lag2, deaths_lag3, incidence_per_1000_lag1, incidence_per_1000_lag2, incidence_per_1000_lag3
FROM gold

d AS (SELECT country, year, is_aggregate_region, value AS deaths FROM silver WHERE dataset_name = 'malaria_deaths_who'),
r AS (SELECT country, year, is_aggregate_region, value AS death_rate_per_100k FROM silver WHERE dataset_name = 'malaria_death_rate'),
i AS (SELECT country, year, is_aggregate_region, value AS incidence_per_1000 FROM silver WHERE dataset_name = 'malaria_incidence'),
panel AS (
    SELECT country, year, deaths, is_aggregate_region, death_rate_per_100k, incidence_per_1000
    FROM d FULL OUTER JOIN r USING (country, year, is_aggregate_region)
           FULL OUTER JOIN i USING (country, year, is_aggregate_region)
),
feat AS (
    SELECT *,
        lag(death_rate_per_100k, 1) OVER w AS death_rate_per_100k_lag1,
        lag(death_rate_per_100k, 2) OVER w AS death_rate_per_100k_lag2,
        lag(death_rate_per_100k, 3) OVER w AS death_rate_per_100k_lag3,
        lag(deaths, 1) OVER w AS deaths_lag1,
        lag(deaths, 2) OVER w AS deaths_lag2,
        lag(deaths, 3) OVER w AS deaths_lag3,
        lag(incidence_per_1000, 1) OVER w AS incidence_per_1000_lag1,
        lag(incidence_per_1000, 2) OVER w AS incidence_per_1000_lag2,
        lag(incidence_per_1000, 3) OVER w AS incidence_per_1000_lag3,
        avg(CASE WHEN isfinite(death_rate_per_100k) THEN death_rate_per_100k END)
            OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS death_rate_per_100k_rolling3,
        avg(CASE WHEN isfinite(deaths) THEN deaths END)
            OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS deaths_rolling3
    FROM panel
    WINDOW w AS (PARTITION BY country ORDER BY year)
),
chg AS (
    SELECT *,
        CASE WHEN death_rate_per_100k IS NULL OR death_rate_per_100k_lag1 IS NULL THEN NULL
             WHEN death_rate_per_100k_lag1 = 0 THEN
                 CASE WHEN death_rate_per_100k > 0 THEN 'inf'::DOUBLE WHEN death_rate_per_100k < 0 THEN '-inf'::DOUBLE END
             WHEN isnan((death_rate_per_100k / death_rate_per_100k_lag1 - 1) * 100) THEN NULL
             ELSE (death_rate_per_100k / death_rate_per_100k_lag1 - 1) * 100 END AS death_rate_per_100k_yoy_pct,
        CASE WHEN deaths IS NULL OR deaths_lag1 IS NULL THEN NULL
             WHEN deaths_lag1 = 0 THEN
                 CASE WHEN deaths > 0 THEN 'inf'::DOUBLE WHEN deaths < 0 THEN '-inf'::DOUBLE END
             WHEN isnan((deaths / deaths_lag1 - 1) * 100) THEN NULL
             ELSE (deaths / deaths_lag1 - 1) * 100 END AS deaths_yoy_pct
    FROM feat
),
bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM panel),
gold AS (
    SELECT country, year, deaths, is_aggregate_region, death_rate_per_100k, incidence_per_1000,
           death_rate_per_100k_lag1, death_rate_per_100k_lag2, death_rate_per_100k_lag3,
           deaths_lag1, deaths_lag2, deaths_lag3,
           incidence_per_1000_lag1, incidence_per_1000_lag2, incidence_per_1000_lag3,
           death_rate_per_100k_rolling3, deaths_rolling3, death_rate_per_100k_yoy_pct, deaths_yoy_pct,
           CASE
               WHEN country IN ('Nigeria', 'Kenya', 'Tanzania', 'Uganda', 'Ghana', 'Mozambique') THEN 'AFRO'
               WHEN country IN ('India', 'Bangladesh', 'Myanmar', 'Indonesia', 'Thailand') THEN 'SEARO'
               WHEN country IN ('Brazil', 'Colombia', 'Venezuela') THEN 'AMRO'
               WHEN country IN ('Papua New Guinea', 'Solomon Islands') THEN 'WPRO'
               WHEN country IN ('Sudan', 'Somalia', 'Yemen') THEN 'EMRO'
               ELSE 'OTHER' END AS who_region,
           CASE WHEN hi <> lo THEN CAST(year - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) END AS year_normalized,
           CAST(CASE WHEN death_rate_per_100k_yoy_pct < 0 THEN 1 ELSE 0 END AS BIGINT) AS improving
    FROM chg, bounds
)

SELECT DISTINCT country,
       CASE
           WHEN country IN ('Nigeria', 'Kenya', 'Tanzania', 'Uganda', 'Ghana', 'Mozambique') THEN 'AFRO'
           WHEN country IN ('India', 'Bangladesh', 'Myanmar', 'Indonesia', 'Thailand') THEN 'SEARO'
           WHEN country IN ('Brazil', 'Colombia', 'Venezuela') THEN 'AMRO'
           WHEN country IN ('Papua New Guinea', 'Solomon Islands') THEN 'WPRO'
           WHEN country IN ('Sudan', 'Somalia', 'Yemen') THEN 'EMRO'
           ELSE 'OTHER' END AS who_region
FROM silver

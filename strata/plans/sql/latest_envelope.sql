WITH c AS (
    SELECT path, modified, regexp_extract(regexp_extract(path, '([^/]+)$', 1), '^(.*)_\d{8}_\d{6}(-\d+)?\.json$', 1) AS dataset_name
    FROM object_listing WHERE starts_with(path, 'bronze/legacy/')
)
SELECT dataset_name, arg_min(path, (epoch_us(modified) * -1, path)) AS path, max(modified) AS modified, count(*)::BIGINT AS candidates
FROM c WHERE dataset_name IN ('malaria_deaths_who', 'malaria_death_rate', 'malaria_incidence') GROUP BY dataset_name

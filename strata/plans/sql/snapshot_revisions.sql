WITH {{all_manifest}},
chosen AS (SELECT DISTINCT dataset_name, snapshot_id FROM visible_manifest),
{{silver}},
snap AS (
    SELECT dataset_name, snapshot_id, max(modified) AS modified FROM visible_manifest GROUP BY dataset_name, snapshot_id
),
ranked AS (
    SELECT dataset_name, snapshot_id,
           row_number() OVER (PARTITION BY dataset_name ORDER BY modified DESC, snapshot_id) AS rnk
    FROM snap
),
two AS (
    SELECT s.dataset_name, r.rnk, s.country, s.year, s.value
    FROM silver s JOIN ranked r USING (dataset_name, snapshot_id) WHERE r.rnk <= 2
),
repeated AS (
    SELECT DISTINCT dataset_name, country, year FROM two GROUP BY dataset_name, rnk, country, year HAVING count(*) > 1
),
single AS (
    SELECT t.* FROM two t ANTI JOIN repeated USING (dataset_name, country, year)
),
n AS (SELECT dataset_name, country, year, value AS new_value FROM single WHERE rnk = 1),
o AS (SELECT dataset_name, country, year, value AS old_value FROM single WHERE rnk = 2),
has_old AS (SELECT DISTINCT dataset_name FROM ranked WHERE rnk = 2),
j AS (
    SELECT dataset_name, country, year, old_value, new_value
    FROM n FULL OUTER JOIN o USING (dataset_name, country, year)
    WHERE dataset_name IN (SELECT dataset_name FROM has_old)
)
SELECT dataset_name, country, year, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            WHEN old_value IS DISTINCT FROM new_value THEN 'revised' END AS change
FROM j WHERE old_value IS NULL OR new_value IS NULL OR old_value IS DISTINCT FROM new_value

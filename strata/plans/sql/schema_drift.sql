WITH firsts AS (
    SELECT dataset_name, snapshot_id, arg_min(columns, path) AS cols FROM bronze_manifest GROUP BY ALL
),
norm AS (
    SELECT dataset_name, snapshot_id,
           list_distinct(list_transform(cols, lambda c: replace(trim(lower(c), {{ws}}), ' ', '_'))) AS cur
    FROM firsts
),
prev AS (
    SELECT *, lag(snapshot_id) OVER w AS previous_id, lag(cur) OVER w AS prv FROM norm
    WINDOW w AS (PARTITION BY dataset_name ORDER BY snapshot_id)
),
diff AS (
    SELECT dataset_name, snapshot_id, previous_id,
           list_sort(list_filter(cur, lambda x: NOT list_contains(prv, x))) AS added,
           list_sort(list_filter(prv, lambda x: NOT list_contains(cur, x))) AS removed
    FROM prev WHERE previous_id IS NOT NULL
)
SELECT * FROM diff WHERE len(added) > 0 OR len(removed) > 0

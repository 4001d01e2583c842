WITH {{all_manifest}},
chosen AS (SELECT DISTINCT dataset_name, snapshot_id FROM visible_manifest),
{{silver}},
moments AS (SELECT DISTINCT dataset_name, modified AS t FROM visible_manifest),
times AS (
    SELECT o.dataset_name, o.t, m.snapshot_id, max(m.modified) AS newest
    FROM moments o JOIN visible_manifest m ON m.dataset_name = o.dataset_name AND m.modified <= o.t
    GROUP BY o.dataset_name, o.t, m.snapshot_id
),
published AS (
    SELECT dataset_name, t, snapshot_id FROM times
    QUALIFY row_number() OVER (PARTITION BY dataset_name, t ORDER BY newest DESC, snapshot_id) = 1
),
periods AS (
    SELECT *, row_number() OVER w AS period, lead(t) OVER w AS until
    FROM published WINDOW w AS (PARTITION BY dataset_name ORDER BY t)
),
held AS (
    SELECT DISTINCT dataset_name, country, year, value, period, t, until
    FROM silver JOIN periods USING (dataset_name, snapshot_id)
),
runs AS (
    SELECT *, period - row_number() OVER (PARTITION BY dataset_name, country, year, value ORDER BY period) AS run FROM held
)
SELECT dataset_name, country, year, value, min(t) AS valid_from,
       CASE WHEN NOT bool_or(until IS NULL) THEN max(until) END AS valid_to
FROM runs GROUP BY dataset_name, country, year, value, run

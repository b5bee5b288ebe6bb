-- uses: distinct_changes
SELECT
    window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS changes,
    count(*) FILTER (estado = 7) AS retries,
    count(DISTINCT id_transaccion) FILTER (estado = 7) AS retried_documents
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, txn_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM distinct_changes
    WHERE op IN ('INSERT', 'UPDATE')
)
GROUP BY window_start
HAVING retries >= 3 AND retries * 5 >= changes

-- uses: distinct_changes
WITH steps AS (
    SELECT
        id_transaccion, tienda_pos, lag(estado) OVER in_order AS from_status, estado AS to_status,
        greatest(date_diff('microsecond', lag(txn_ts) OVER in_order, txn_ts), 0) / 1e6 AS seconds
    FROM distinct_changes
    WINDOW in_order AS (PARTITION BY id_transaccion ORDER BY seq)
    QUALIFY from_status <> estado AND op <> 'DELETE' AND lag(op) OVER in_order <> 'DELETE'
)
SELECT
    tienda_pos, from_status, to_status, count(*) AS moves,
    count(DISTINCT id_transaccion) AS documents,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY tienda_pos, from_status) AS share
FROM steps
GROUP BY tienda_pos, from_status, to_status

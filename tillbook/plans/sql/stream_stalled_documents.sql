-- uses: distinct_changes
SELECT
    seq, id_transaccion, tienda_pos, estado, txn_ts AS waiting_since,
    lead(txn_ts) OVER (PARTITION BY id_transaccion ORDER BY seq) AS resolved_at
FROM distinct_changes
QUALIFY op IN ('INSERT', 'UPDATE') AND estado IN (1, 7)
    AND coalesce(resolved_at, max(txn_ts) OVER ()) > txn_ts + INTERVAL 60 MINUTE

WITH in_force AS (
    SELECT
        id_transaccion, seq, op, tienda_pos, estado,
        unnest(generate_series(
            txn_ts::DATE, (SELECT max(txn_ts)::DATE FROM document_changes), INTERVAL 1 DAY
        ))::DATE AS day
    FROM document_changes
)
SELECT day, tienda_pos, estado, count(*) AS documents
FROM (
    FROM in_force
    QUALIFY row_number() OVER (PARTITION BY id_transaccion, day ORDER BY seq DESC) = 1
)
WHERE op <> 'DELETE'
GROUP BY ALL

WITH delays AS (
    SELECT
        arg_min(tienda_pos, seq) AS tienda_pos,
        strftime(arg_min(fecha_pos, seq), '%Y%m') AS month,
        floor(date_diff(
            'microsecond',
            arg_min(fecha_pos, seq),
            arg_min(txn_ts, seq) FILTER (estado = 3 AND op <> 'DELETE')
        ) / 1e6)::BIGINT AS delay
    FROM document_changes
    GROUP BY id_transaccion
)
SELECT
    tienda_pos, month, count(*) AS documents, count(delay) AS accepted,
    count(*) FILTER (delay > 172800) AS overdue,
    list(delay ORDER BY delay NULLS LAST)[(accepted * 50 + 99) // 100] AS median_seconds,
    list(delay ORDER BY delay NULLS LAST)[(accepted * 95 + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds
FROM delays
GROUP BY tienda_pos, month

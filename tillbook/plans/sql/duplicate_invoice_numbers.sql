-- uses: keyed_fiscal_numbers
SELECT
    invoice_id, fecha, almacen, terminal, trx,
    count(*) OVER (PARTITION BY invoice_id) AS holders,
    first_seen,
    row_number() OVER (
        PARTITION BY invoice_id ORDER BY first_seen NULLS LAST, fecha, almacen, terminal, trx
    ) AS position
FROM (
    SELECT
        prefijo || right(consecutivo_fiscal, 7) AS invoice_id, fecha, almacen, terminal, trx,
        min(fecha_carga) AS first_seen
    FROM keyed_fiscal_numbers
    GROUP BY ALL
)
WHERE invoice_id IS NOT NULL
QUALIFY holders > 1

-- uses: stream_invoices
WITH first_numbers AS (
    SELECT fecha, almacen, terminal, trx, prefijo, right(consecutivo_fiscal, 7) AS consecutivo
    FROM keyed_fiscal_numbers
    QUALIFY row_number() OVER (
        PARTITION BY fecha, almacen, terminal, trx
        ORDER BY prefijo NULLS LAST, consecutivo NULLS LAST
    ) = 1
), first_times AS (
    SELECT fecha, almacen, terminal, trx, min(fecha_hora) AS fecha_pos
    FROM keyed_tenders
    GROUP BY fecha, almacen, terminal, trx
), stored AS (
    SELECT
        strftime(fecha_pos, '%Y%m%d') AS fecha, tienda_pos AS almacen,
        right('000' || terminal, 3) AS terminal, right('0000' || transaccion, 4) AS trx
    FROM json_documents
)
SELECT
    fecha, almacen, terminal, trx,
    left(prefijo, 4) AS prefijo, consecutivo, fecha_pos, invoice_count
FROM stream_invoices
JOIN first_numbers USING (fecha, almacen, terminal, trx)
JOIN first_times USING (fecha, almacen, terminal, trx)
ANTI JOIN stored USING (fecha, almacen, terminal, trx)
WHERE length(rtrim(prefijo, ' ')) <= 4 AND length(rtrim(almacen, ' ')) <= 4
    AND consecutivo IS NOT NULL AND fecha_pos IS NOT NULL

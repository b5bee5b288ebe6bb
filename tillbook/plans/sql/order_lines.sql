-- uses: invoice_lines
SELECT
    fecha, almacen, terminal, trx,
    row_number() OVER (PARTITION BY fecha, almacen, terminal, trx ORDER BY line_id) AS position,
    line_id
FROM invoice_lines

-- uses: own_totals, mandate_totals
SELECT
    fecha, almacen, terminal, trx, own_class,
    COLUMNS('^own_(gross|discount|subtotal|vat|payable|base|taxable)$'), COLUMNS('^mandate_')
FROM (
    SELECT
        fecha, almacen, terminal, trx,
        COLUMNS('^(gross|discount|subtotal|vat|payable|base|taxable)$') AS 'mandate_\1'
    FROM mandate_totals
    SEMI JOIN detail_lines USING (fecha, almacen, terminal, trx)
)
LEFT JOIN (
    SELECT
        fecha, almacen, terminal, trx, own_class,
        COLUMNS('^(gross|discount|subtotal|vat|payable|base|taxable)$') AS 'own_\1'
    FROM own_totals
) USING (fecha, almacen, terminal, trx)

-- uses: ticket_headers, own_totals, mandate_totals, allowance_totals
SELECT
    fecha, almacen, terminal, trx, fecha_hora, customer, issue_time, own_class,
    own.vat + mandate.vat AS tax_amount,
    own.base + mandate.base AS line_extension,
    own.taxable + mandate.taxable AS tax_exclusive,
    own.payable + mandate.payable AS tax_inclusive,
    own.payable + mandate.payable - expense_discount - change_adjustment AS payable_amount,
    allowance_total
FROM ticket_headers
JOIN mandate_totals AS mandate USING (fecha, almacen, terminal, trx)
LEFT JOIN own_totals AS own USING (fecha, almacen, terminal, trx)
LEFT JOIN allowance_totals USING (fecha, almacen, terminal, trx)

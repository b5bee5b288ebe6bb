-- uses: ticket_exceptions, invoice_lines, payment_entries, tax_by_rate
WITH entries AS (
    SELECT fecha, almacen, terminal, trx, 'line' AS list FROM invoice_lines
    UNION ALL SELECT fecha, almacen, terminal, trx, 'payment' FROM payment_entries
    UNION ALL SELECT fecha, almacen, terminal, trx, 'tax' FROM tax_by_rate
    UNION ALL SELECT fecha, almacen, terminal, trx, 'allowance' FROM document_allowances
    UNION ALL SELECT *, 'none' FROM all_tickets
), sizes AS (
    SELECT
        fecha, almacen, terminal, trx,
        count(*) FILTER (list = 'line') AS line_count,
        count(*) FILTER (list = 'payment') AS payment_count,
        count(*) FILTER (list = 'tax') AS tax_count,
        count(*) FILTER (list = 'allowance') AS allowance_count
    FROM entries
    GROUP BY ALL
)
SELECT
    fecha, almacen, terminal, trx, invoice_id, profile_id,
    if(customer = '999999999999', '222222222222', customer) AS customer,
    issue_time, tax_amount, payable_amount, line_count, payment_count, tax_count, allowance_count
FROM totals_in_context
JOIN sizes USING (fecha, almacen, terminal, trx)
ANTI JOIN (FROM ticket_exceptions WHERE withheld) USING (fecha, almacen, terminal, trx)

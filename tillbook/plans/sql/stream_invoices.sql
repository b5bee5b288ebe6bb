-- uses: issue_invoices
SELECT
    fecha, almacen, terminal, trx, count(*) AS invoice_count, min(invoice_id) AS invoice_id,
    line_count, max(payable_amount) AS payable_amount
FROM issue_invoices
GROUP BY ALL

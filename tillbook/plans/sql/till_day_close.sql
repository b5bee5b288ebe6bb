-- uses: all_tickets, consolidate_lines, invoice_numbers
WITH days AS (
    SELECT fecha, almacen, terminal, count(*) AS tickets FROM all_tickets GROUP BY ALL
), numbers AS (
    SELECT
        fecha, almacen, terminal, min(invoice_id) AS first_invoice, max(invoice_id) AS last_invoice
    FROM invoice_numbers
    GROUP BY ALL
), sold AS (
    SELECT fecha, almacen, terminal, sum(neto) AS neto, sum(iva) AS iva
    FROM consolidate_lines
    GROUP BY ALL
), tendered AS (
    SELECT
        fecha, almacen, terminal,
        sum(valor) FILTER (coalesce(medio_pago, '') NOT IN ('81', '82', '83', '84')) AS paid,
        sum(valor) FILTER (medio_pago IN ('81', '82', '84')) AS expense,
        sum(valor) FILTER (medio_pago = '83') AS change
    FROM keyed_tenders
    GROUP BY ALL
)
SELECT
    fecha, almacen, terminal, tickets, first_invoice, last_invoice,
    coalesce(neto, 0) AS net_sales, coalesce(iva, 0) AS vat, coalesce(paid, 0) AS payments,
    coalesce(expense, 0) AS expense_discounts, coalesce(change, 0) AS change_adjustments,
    payments + expense_discounts + change_adjustments - net_sales::DECIMAL(38, 4)
        - vat::DECIMAL(38, 4) AS difference
FROM days
LEFT JOIN numbers USING (fecha, almacen, terminal)
LEFT JOIN sold USING (fecha, almacen, terminal)
LEFT JOIN tendered USING (fecha, almacen, terminal)

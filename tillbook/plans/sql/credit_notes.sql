-- uses: consolidate_lines, issue_invoices, last_refund_links
WITH refunds AS (
    SELECT
        fecha, almacen, terminal, trx, [fecha, almacen, terminal, trx] AS ticket,
        count(*) AS line_count,
        (-sum(neto))::DECIMAL(28, 2) AS net, (-coalesce(sum(iva), 0))::DECIMAL(28, 2) AS vat
    FROM consolidate_lines
    GROUP BY fecha, almacen, terminal, trx
    HAVING sum(neto) < 0
),
numbers AS (
    SELECT [fecha, almacen, terminal, trx] AS ticket, min(invoice_id) AS invoice_id
    FROM issue_invoices
    GROUP BY ticket
)
SELECT
    fecha, almacen, terminal, trx,
    CASE
        WHEN links.sale IS NULL THEN 'no_link'
        WHEN original.invoice_id IS NULL THEN 'no_original'
        WHEN note.invoice_id IS NULL THEN 'no_number'
        ELSE 'issued'
    END AS status,
    note.invoice_id AS note_id, original.invoice_id AS original_invoice_id, line_count, net, vat
FROM refunds
LEFT JOIN last_refund_links AS links ON links.ticket = refunds.ticket
LEFT JOIN numbers AS note ON note.ticket = refunds.ticket
LEFT JOIN (FROM numbers ANTI JOIN refunds USING (ticket)) AS original
    ON original.ticket = links.sale AND original.ticket[1] <= refunds.fecha

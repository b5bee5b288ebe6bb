-- uses: all_tickets, ticket_exceptions, issue_invoices
WITH requests AS (
    SELECT
        enlace_id, fecha_venta AS fecha, almacen_venta AS almacen,
        right('000' || terminal_venta, 3) AS terminal, right('0000' || transaccion_venta, 4) AS trx
    FROM refund_links
), faults AS (
    SELECT
        fecha, almacen, terminal, trx,
        list(reason ORDER BY reason) AS reasons, bool_or(withheld) AS withheld
    FROM ticket_exceptions
    GROUP BY ALL
), invoiced AS (
    SELECT fecha, almacen, terminal, trx, count(*) AS invoices FROM issue_invoices GROUP BY ALL
)
SELECT
    enlace_id,
    CASE
        WHEN fecha || almacen || terminal || trx IS NULL THEN 'bad_request'
        WHEN known IS NULL THEN 'unknown'
        WHEN withheld THEN 'withheld'
        WHEN invoices IS NULL THEN 'incomplete'
        ELSE 'answered'
    END AS outcome,
    coalesce(reasons, []) AS reasons,
    coalesce(invoices, 0) AS invoice_count
FROM requests
LEFT JOIN (SELECT *, true AS known FROM all_tickets) USING (fecha, almacen, terminal, trx)
LEFT JOIN faults USING (fecha, almacen, terminal, trx)
LEFT JOIN invoiced USING (fecha, almacen, terminal, trx)

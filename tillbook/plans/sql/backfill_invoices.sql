-- uses: issue_invoices
WITH invoiced AS (
    SELECT fecha, almacen, terminal, trx, count(*) AS issued, sum(payable_amount) AS payable
    FROM issue_invoices
    GROUP BY ALL
), held AS (
    SELECT DISTINCT fecha, almacen, terminal, trx, true AS is_held
    FROM ticket_exceptions WHERE withheld
)
SELECT
    fecha, count(*) AS tickets, count(issued) AS invoiced, count(is_held) AS withheld,
    count(*) - count(issued) - count(is_held) AS incomplete,
    coalesce(sum(issued), 0)::BIGINT AS invoices,
    coalesce(sum(payable), 0) AS payable_total
FROM all_tickets
LEFT JOIN invoiced USING (fecha, almacen, terminal, trx)
LEFT JOIN held USING (fecha, almacen, terminal, trx)
GROUP BY fecha

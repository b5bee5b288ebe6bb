-- uses: ticket_values, ticket_takings
SELECT
    fecha, almacen, terminal, trx,
    CASE
        WHEN tender_total IS NULL THEN 'no_tenders'
        WHEN line_total IS NULL THEN 'no_lines'
        WHEN difference > 1 THEN 'overpaid'
        WHEN difference < -1 THEN 'underpaid'
    END AS status,
    line_total, tender_total, difference
FROM (
    SELECT *, coalesce(tender_total, 0) - coalesce(line_total, 0)::DECIMAL(38, 4) AS difference
    FROM ticket_values
    FULL JOIN ticket_takings USING (fecha, almacen, terminal, trx)
)
WHERE status IS NOT NULL

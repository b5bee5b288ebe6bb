-- uses: consolidate_lines, credit_notes, last_refund_links
WITH sale_totals AS (
    SELECT
        [fecha, almacen, terminal, trx] AS sale,
        sum(coalesce(neto, 0)) + sum(coalesce(iva, 0)) AS sold
    FROM consolidate_lines
    GROUP BY sale
)
SELECT
    fecha, almacen, terminal, trx, note_id, original_invoice_id,
    (row_number() OVER so_far)::INT AS position,
    (net + vat)::DECIMAL(28, 2) AS credited,
    coalesce(sold, 0)::DECIMAL(28, 2) AS sale_total,
    (sale_total - sum(net + vat) OVER so_far)::DECIMAL(28, 2) AS balance,
    balance < 0 AS over_credited
FROM credit_notes
JOIN last_refund_links ON ticket = [fecha, almacen, terminal, trx]
LEFT JOIN sale_totals USING (sale)
WHERE status = 'issued'
WINDOW so_far AS (PARTITION BY sale ORDER BY fecha, almacen, terminal, trx)

-- uses: detail_lines, keyed_scans, keyed_tenders
WITH sold AS (
    SELECT
        fecha, almacen, terminal, trx, count(*) AS line_count,
        sum(l.gross) AS gross,
        sum(l.discount) AS discount,
        sum(l.gross) - sum(l.discount) AS subtotal,
        sum(iva) AS vat,
        sum(l.gross) - sum(l.discount) + sum(iva) AS payable,
        coalesce(sum(neto) FILTER (codigo <> '108046853797'), 0) AS base
    FROM detail_lines AS l
    WHERE kind = 'mandate'
    GROUP BY ALL
)
SELECT *, base AS taxable FROM sold
UNION ALL
SELECT *, 1, 0, 0, 0, 0, 0, 0, 0
FROM (
    SELECT fecha, almacen, terminal, trx FROM keyed_scans
    UNION SELECT fecha, almacen, terminal, trx FROM keyed_tenders
    EXCEPT SELECT fecha, almacen, terminal, trx FROM sold
)

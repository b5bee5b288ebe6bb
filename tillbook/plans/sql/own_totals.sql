-- uses: detail_lines
SELECT
    fecha, almacen, terminal, trx, left(indicat3, 1) AS own_class, count(*) AS line_count,
    sum(l.gross) AS gross,
    sum(l.discount) AS discount,
    sum(l.gross) - sum(l.discount) AS subtotal,
    sum(iva) AS vat,
    sum(l.gross) - sum(l.discount) + sum(iva) AS payable,
    sum(neto) AS base,
    sum(if(vat_excluded, 0, neto)) AS taxable
FROM detail_lines AS l
WHERE kind = 'own'
GROUP BY ALL

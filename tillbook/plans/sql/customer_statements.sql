-- uses: identified_tenders, consolidate_lines
SELECT
    customer, left(fecha, 6) AS month,
    count(DISTINCT (fecha, almacen, terminal, trx)) AS tickets,
    count(DISTINCT almacen) AS store_count,
    coalesce(sum(neto), 0) AS base, coalesce(sum(iva), 0) AS vat
FROM (
    SELECT fecha, almacen, terminal, trx, min(customer) AS customer
    FROM identified_tenders
    GROUP BY ALL
)
LEFT JOIN consolidate_lines USING (fecha, almacen, terminal, trx)
GROUP BY ALL

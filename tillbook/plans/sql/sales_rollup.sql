-- uses: consolidate_lines
SELECT
    3 - grouping(month) - grouping(almacen) - grouping(family) AS level,
    month, almacen, family,
    count(DISTINCT ticket) AS tickets, count(*) AS line_count,
    coalesce(sum(gross), 0) AS gross, coalesce(sum(discount), 0) AS discount,
    coalesce(sum(neto), 0) AS neto, coalesce(sum(iva), 0) AS iva
FROM (
    SELECT *, left(fecha, 6) AS month, [fecha, almacen, terminal, trx] AS ticket
    FROM consolidate_lines
)
GROUP BY ROLLUP (month, almacen, family)
HAVING count(*) > 0

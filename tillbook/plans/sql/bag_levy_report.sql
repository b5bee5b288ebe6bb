-- uses: consolidate_lines
SELECT
    almacen, left(fecha, 6) AS month,
    count(DISTINCT (fecha, terminal, trx)) AS tickets,
    count(DISTINCT (fecha, terminal, trx)) FILTER (is_bag) AS bag_tickets,
    bag_tickets / tickets AS bag_share,
    coalesce(sum(cantidad) FILTER (is_bag), 0) AS bags,
    coalesce(sum(neto) FILTER (is_bag), 0) AS levy,
    coalesce(sum(neto) FILTER (is_bag AND left(indicat3, 1) IS DISTINCT FROM '4'), 0)
        AS misclassified_levy
FROM (SELECT *, codigo = '108046853797' AS is_bag FROM consolidate_lines)
GROUP BY almacen, month

-- uses: consolidate_lines
SELECT
    *, base + vat AS collected, sum(base + vat) OVER (PARTITION BY codigo ORDER BY fecha) AS balance
FROM (
    SELECT
        codigo, fecha, count(DISTINCT (almacen, terminal, trx)) AS tickets,
        coalesce(sum(cantidad), 0) AS quantity,
        coalesce(sum(neto), 0) AS base,
        coalesce(sum(iva), 0) AS vat
    FROM consolidate_lines
    WHERE indicat3 LIKE '4%' AND codigo <> '108046853797'
    GROUP BY ALL
)

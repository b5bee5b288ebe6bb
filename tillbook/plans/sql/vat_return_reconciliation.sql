-- uses: consolidate_lines, keyed_documents
WITH statuses AS (
    SELECT fecha, almacen, terminal, trx, list(DISTINCT estado) AS statuses
    FROM keyed_documents
    GROUP BY ALL
)
SELECT
    left(fecha, 6) AS month,
    almacen,
    CASE
        WHEN statuses IS NULL THEN 'no_document'
        WHEN list_contains(statuses, 3) THEN 'accepted'
        WHEN statuses = [4] THEN 'rejected'
        ELSE 'pending'
    END AS standing,
    count(DISTINCT [fecha, terminal, trx]) AS tickets,
    count(*) AS line_count,
    coalesce(sum(neto), 0)::DECIMAL(28, 2) AS base,
    coalesce(sum(iva), 0)::DECIMAL(28, 2) AS vat
FROM consolidate_lines
ANTI JOIN (FROM stores WHERE prefijo = 'SE') ON numero = right('000' || almacen, 3)
LEFT JOIN statuses USING (fecha, almacen, terminal, trx)
WHERE codigo IS DISTINCT FROM '108046853797'
GROUP BY ALL

-- uses: invoice_numbers
WITH RECURSIVE held AS (
    SELECT DISTINCT fecha, almacen, terminal, trx, invoice_id
    FROM invoice_numbers
    WHERE invoice_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.invoice_id, b.invoice_id AS other
    FROM held AS a JOIN held AS b USING (fecha, almacen, terminal, trx)
), reached AS (
    SELECT invoice_id, other FROM links
    UNION
    SELECT reached.invoice_id, links.other
    FROM reached JOIN links ON links.invoice_id = reached.other
), grouped AS (
    SELECT DISTINCT fecha, almacen, terminal, trx, group_id, group_numbers
    FROM held
    JOIN (
        SELECT invoice_id, min(other) AS group_id, count(*) AS group_numbers
        FROM reached GROUP BY ALL
    ) USING (invoice_id)
)
SELECT
    fecha, almacen, terminal, trx, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_tickets, group_numbers
FROM grouped
QUALIFY group_tickets > 1 OR group_numbers > 1

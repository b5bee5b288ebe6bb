-- uses: consolidate_lines
WITH scanned AS (
    SELECT
        fecha, almacen, terminal, count(*) AS scans,
        count(*) FILTER (cantidad < 0) AS negative_scans,
        coalesce(sum(precio) FILTER (cantidad < 0), 0) AS negative_amount,
        count(DISTINCT (
            trx, codigo, remision, fecha_hora, rec1, family, hora_pos, porcentaje, desc_iva
        )) AS line_groups,
        count(DISTINCT trx) AS tickets
    FROM keyed_scans
    GROUP BY ALL
), kept AS (
    SELECT fecha, almacen, terminal, count(*) AS kept_lines, count(DISTINCT trx) AS kept_tickets
    FROM consolidate_lines
    GROUP BY ALL
)
SELECT
    scanned.* EXCLUDE (tickets),
    line_groups - coalesce(kept_lines, 0) AS voided_groups,
    voided_groups / line_groups AS void_share,
    tickets - coalesce(kept_tickets, 0) AS voided_tickets
FROM scanned
LEFT JOIN kept USING (fecha, almacen, terminal)

WITH raw AS (
    SELECT 'pos_scans' AS source, fecha_pos, almacen_pos, term, trx, precio AS amount FROM pos_scans
    UNION ALL
    SELECT 'tenders', fecha_pos, almacen_pos, terminal, transaccion, valor FROM tenders
    UNION ALL
    SELECT 'fiscal_numbers', fecha_pos, almacen_pos, nro_terminal, nro_transaccion, NULL
    FROM fiscal_numbers
)
SELECT
    source, if(is_keyed, fecha_pos, NULL) AS fecha, count(*) AS row_count,
    count(DISTINCT (almacen_pos, right('000' || term, 3), right('0000' || trx, 4)))
        FILTER (is_keyed) AS ticket_count,
    sum(amount) AS amount
FROM (SELECT *, fecha_pos || almacen_pos || term || trx IS NOT NULL AS is_keyed FROM raw)
GROUP BY ALL

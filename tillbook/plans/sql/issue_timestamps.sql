-- uses: keyed_tenders
SELECT
    fecha, almacen, terminal, trx,
    fecha[1:4] || '-' || fecha[5:6] || '-' || fecha[7:8] AS issue_date,
    hora_pos[1:2] || ':' || hora_pos[3:4] || ':00-05:00' AS issue_time
FROM keyed_tenders

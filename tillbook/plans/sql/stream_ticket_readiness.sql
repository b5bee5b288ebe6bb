-- uses: keyed_scans, keyed_tenders, keyed_fiscal_numbers
WITH arrivals AS (
    SELECT fecha, almacen, terminal, trx, feed, count(*) AS rows, min(fecha_carga) AS arrived
    FROM (
        SELECT fecha, almacen, terminal, trx, fecha_carga, 'scan' AS feed FROM keyed_scans
        UNION ALL
        SELECT fecha, almacen, terminal, trx, fecha_carga, 'tender' FROM keyed_tenders
        UNION ALL
        SELECT fecha, almacen, terminal, trx, fecha_carga, 'fiscal' FROM keyed_fiscal_numbers
    )
    GROUP BY ALL
)
SELECT
    fecha, almacen, terminal, trx,
    max(if(feed = 'scan', rows, 0)) AS scan_rows,
    max(if(feed = 'tender', rows, 0)) AS tender_rows,
    max(if(feed = 'fiscal', rows, 0)) AS fiscal_rows,
    count(*) = 3 AS ready,
    min(arrived) AS first_seen,
    if(count(arrived) = 3, max(arrived), NULL) AS ready_at
FROM arrivals
GROUP BY ALL

-- uses: keyed_scans, keyed_tenders, keyed_fiscal_numbers
WITH loaded AS (
    SELECT 'pos_scans' AS source, almacen, fecha, fecha_carga FROM keyed_scans
    UNION ALL SELECT 'tenders', almacen, fecha, fecha_carga FROM keyed_tenders
    UNION ALL SELECT 'fiscal_numbers', almacen, fecha, fecha_carga FROM keyed_fiscal_numbers
), dated AS (
    SELECT
        *,
        if(regexp_full_match(fecha, '[0-9]{8}'), try_strptime(fecha, '%Y%m%d'), NULL) AS midnight,
        fecha_carga >= midnight + INTERVAL 30 HOUR AS is_late
    FROM loaded
)
SELECT
    source, almacen, left(fecha, 6) AS month, count(*) AS row_count,
    count(*) FILTER (is_late) AS late_rows, late_rows / row_count AS late_share,
    max(date_diff('day', midnight, fecha_carga)) FILTER (is_late) AS max_days_late
FROM dated
GROUP BY source, almacen, month

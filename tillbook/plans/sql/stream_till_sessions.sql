-- uses: keyed_tenders
WITH marked AS (
    SELECT *, fecha_hora > lag(fecha_hora) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM keyed_tenders
    WHERE fecha_hora IS NOT NULL
    WINDOW in_order AS (PARTITION BY almacen, terminal ORDER BY fecha_hora)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS session
    FROM marked
    WINDOW in_order AS (PARTITION BY almacen, terminal ORDER BY fecha_hora)
)
SELECT
    almacen, terminal, min(fecha_hora) AS session_start, max(fecha_hora) AS last_sale,
    count(*) AS tender_count, count(DISTINCT (fecha, trx)) AS tickets,
    coalesce(sum(valor), 0) AS amount
FROM numbered
GROUP BY almacen, terminal, session

-- uses: keyed_tenders, least_authority_codes
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY almacen, month), 0) AS share
FROM (
    SELECT
        almacen, left(fecha, 6) AS month, authority_code, count(*) AS tender_count,
        count(DISTINCT (fecha, terminal, trx)) AS tickets, coalesce(sum(valor), 0) AS amount
    FROM keyed_tenders
    LEFT JOIN least_authority_codes ON code IS NOT DISTINCT FROM medio_pago
    WHERE coalesce(medio_pago, '') NOT IN ('81', '82', '83', '84')
    GROUP BY ALL
)

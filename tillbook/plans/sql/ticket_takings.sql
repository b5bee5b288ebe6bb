-- uses: keyed_tenders
SELECT fecha, almacen, terminal, trx, coalesce(sum(valor), 0) AS tender_total
FROM keyed_tenders
GROUP BY ALL

-- uses: allowance_base, keyed_tenders
WITH largest AS (
    SELECT
        fecha, almacen, terminal, trx, allowance_base AS base,
        coalesce(max(valor) FILTER (medio_pago IN ('81', '82', '84') AND valor > 0), 0) AS expense,
        coalesce(max(valor) FILTER (medio_pago = '83' AND valor > 0), 0) AS change
    FROM allowance_base
    LEFT JOIN keyed_tenders USING (fecha, almacen, terminal, trx)
    GROUP BY ALL
), scaled AS (
    SELECT *, (valor * 10000)::HUGEINT AS v, nullif((base * 100)::HUGEINT, 0) AS b
    FROM largest UNPIVOT (valor FOR kind IN (expense, change))
)
SELECT
    fecha, almacen, terminal, trx, kind,
    CASE WHEN kind = 'expense' THEN '1' WHEN valor > 0 THEN '02' ELSE '2' END AS allowance_id,
    if(kind = 'expense', '02', '01') AS reason_code,
    if(kind = 'expense', 'DESCUENTOS AL GASTO', 'BONO POR CAMBIO') AS reason,
    round(valor, 2) AS amount,
    base,
    if(valor = 0, 0, sign(b) * ((2 * v + abs(b)) // (2 * abs(b))))::DECIMAL(18, 2) AS "percent"
FROM scaled

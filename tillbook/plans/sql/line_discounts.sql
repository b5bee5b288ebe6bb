-- uses: detail_lines
SELECT
    fecha, almacen, terminal, trx, line_no::VARCHAR AS line_id,
    discount::VARCHAR AS amount,
    gross::VARCHAR AS base_amount,
    ((sign(d * g) * ((2 * abs(d) + abs(g)) // (2 * abs(g))))::BIGINT * 0.01)::VARCHAR AS "percent",
    'false' AS charge_indicator, '9999DCTO01' AS reason_code, 'Descuento producto' AS reason
FROM (
    SELECT *, (discount * 1000000)::HUGEINT AS d, nullif((gross * 100)::HUGEINT, 0) AS g
    FROM detail_lines
)
WHERE kind IS NOT NULL

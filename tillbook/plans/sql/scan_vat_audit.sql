-- uses: keyed_scans
SELECT
    fecha, almacen, terminal, trx, codigo, porcentaje, iva,
    (sign(n * r) * ((2 * abs(n) + abs(r)) // (2 * abs(r))))::BIGINT * 0.01 AS expected_iva,
    iva - expected_iva AS difference
FROM (
    SELECT
        *,
        ((precio::DECIMAL(28, 4) - descuento) * 10000)::HUGEINT * (porcentaje * 100)::HUGEINT AS n,
        nullif((porcentaje * 100)::HUGEINT + 10000, 0) * 100 AS r
    FROM keyed_scans
)
WHERE abs(difference) > 1

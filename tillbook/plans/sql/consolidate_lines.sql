-- uses: keyed_scans
-- DuckDB divides decimals as doubles, so quotients are rounded in scaled integers throughout.
WITH merged AS (
    SELECT
        fecha, almacen, terminal, trx,
        codigo, remision, fecha_hora, rec1, family, hora_pos, porcentaje, desc_iva,
        sum(cantidad)::DECIMAL(24, 4) AS cantidad,
        sum(precio)::DECIMAL(24, 4) AS precio,
        sum(descuento)::DECIMAL(24, 4) AS descuento,
        sum(round(iva, 2))::DECIMAL(22, 2) AS iva,
        sum(round(neto, 2))::DECIMAL(22, 2) AS neto,
        min(indicat3) AS indicat3
    FROM keyed_scans AS scan
    GROUP BY ALL
    HAVING sum(scan.neto) <> 0
), scaled AS (
    SELECT
        *,
        (precio * 1000000)::HUGEINT AS p,
        (descuento * 1000000)::HUGEINT AS d,
        nullif((porcentaje * 100)::HUGEINT + 10000, 0) AS r
    FROM merged
)
SELECT
    * EXCLUDE (p, d, r),
    (sign(p * r) * ((2 * abs(p) + abs(r)) // (2 * abs(r))))::BIGINT * 0.01 AS gross,
    (sign(d * r) * ((2 * abs(d) + abs(r)) // (2 * abs(r))))::BIGINT * 0.01 AS discount
FROM scaled

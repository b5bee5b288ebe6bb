-- uses: keyed_fiscal_numbers
SELECT
    *,
    least(greatest((stratum_size + 99) // 100, 5), stratum_size) AS sample_size,
    stratum_size / sample_size AS weight
FROM (
    SELECT
        *, left(fecha, 6) AS month,
        sha256(concat_ws('|', 'audit1', fecha, almacen, terminal, trx)) AS lot,
        count(*) OVER (PARTITION BY almacen, left(fecha, 6)) AS stratum_size
    FROM (SELECT DISTINCT fecha, almacen, terminal, trx FROM keyed_fiscal_numbers)
)
QUALIFY row_number() OVER (PARTITION BY almacen, month ORDER BY lot, fecha, terminal, trx)
    <= sample_size

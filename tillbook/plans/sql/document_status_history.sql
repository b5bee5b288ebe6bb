-- uses: distinct_changes
WITH marked AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY id_transaccion) AS places,
        op = 'DELETE' OR coalesce(lag(op) OVER in_order = 'DELETE', true)
            OR lag(estado) OVER in_order <> estado AS is_border
    FROM distinct_changes
    WINDOW in_order AS (PARTITION BY id_transaccion ORDER BY seq)
), borders AS (
    SELECT
        *,
        lead(txn_ts) OVER in_order AS valid_to,
        coalesce(lead(place) OVER in_order, places + 1) - place AS changes
    FROM marked
    WHERE is_border
    WINDOW in_order AS (PARTITION BY id_transaccion ORDER BY seq)
)
SELECT
    id_transaccion, row_number() OVER (PARTITION BY id_transaccion ORDER BY seq) AS period_no,
    estado, txn_ts AS valid_from, valid_to, changes
FROM borders
WHERE op <> 'DELETE'

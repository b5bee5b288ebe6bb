-- uses: distinct_changes
SELECT
    nullif(trim(observaciones, ' '), '') AS cause,
    count(*) AS rejections,
    count(DISTINCT id_transaccion) AS documents,
    count(DISTINCT id_transaccion) - count(DISTINCT id_transaccion) FILTER (NOT is_overcome)
        AS accepted_later
FROM (
    SELECT
        *,
        bool_or(status = 3) OVER (PARTITION BY id_transaccion ORDER BY seq DESC) AS is_overcome,
        lag(status) OVER (PARTITION BY id_transaccion ORDER BY seq) AS status_before
    FROM (SELECT *, CASE WHEN op <> 'DELETE' THEN estado END AS status FROM distinct_changes)
)
WHERE status = 4 AND status_before IS DISTINCT FROM 4
GROUP BY cause

-- uses: consolidate_lines
SELECT
    almacen, month,
    row_number() OVER (PARTITION BY almacen, month ORDER BY discount DESC, product) AS position,
    product,
    (SELECT min(prd_desc) FROM products WHERE upper(rtrim(prd_code, ' ')) = product) AS description,
    discount, gross
FROM (
    SELECT
        almacen, left(fecha, 6) AS month, upper(rtrim(codigo, ' ')) AS product,
        sum(discount) AS discount, coalesce(sum(gross), 0) AS gross
    FROM consolidate_lines
    WHERE codigo IS NOT NULL
    GROUP BY ALL
)
WHERE discount > 0
QUALIFY position <= 10

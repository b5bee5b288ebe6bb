WITH counted AS (
    SELECT
        upper(rtrim(codigo, ' ')) AS product, try_strptime(fecha_pos, '%Y%m%d')::DATE AS day,
        porcentaje AS rate, count(*) AS at_rate
    FROM pos_scans
    WHERE codigo IS NOT NULL AND porcentaje IS NOT NULL AND day IS NOT NULL
        AND regexp_full_match(fecha_pos, '[0-9]{8}')
    GROUP BY ALL
), days AS (
    SELECT *, sum(at_rate) OVER (PARTITION BY product, day) AS on_day
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY product, day ORDER BY at_rate DESC, rate) = 1
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product ORDER BY day)
            - row_number() OVER (PARTITION BY product, rate ORDER BY day) AS run
    FROM days
)
SELECT
    product, min(day) AS first_day, max(day) AS last_day, rate,
    sum(on_day)::BIGINT AS scans, sum(on_day - at_rate)::BIGINT AS stray_scans
FROM runs
GROUP BY product, rate, run

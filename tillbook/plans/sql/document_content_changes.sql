-- uses: distinct_changes
WITH paired AS (
    SELECT
        *,
        lag(change) OVER in_order AS old,
        min(seq) FILTER (estado = 3) OVER (PARTITION BY id_transaccion) AS accepted_seq
    FROM distinct_changes AS change
    WINDOW in_order AS (PARTITION BY id_transaccion ORDER BY seq)
)
SELECT
    seq, id_transaccion, txn_ts, old.seq AS previous_seq,
    list_filter([
        if(nullif(old.numero, numero) IS NOT NULL, 'numero', NULL),
        if(nullif(old.prefijo, prefijo) IS NOT NULL, 'prefijo', NULL),
        if(nullif(old.xml_cufe, xml_cufe) IS NOT NULL, 'xml_cufe', NULL),
        if(nullif(old.xml_qr, xml_qr) IS NOT NULL, 'xml_qr', NULL),
        if(nullif(old.xml_texto, xml_texto) IS NOT NULL, 'xml_texto', NULL)
    ], lambda field: field IS NOT NULL) AS fields,
    coalesce(accepted_seq < seq, false) AS after_acceptance
FROM paired
WHERE op = 'UPDATE' AND len(fields) > 0

-- uses: distinct_changes
SELECT
    seq, id_transaccion, prefijo, numero, xml_texto, xml_cufe, xml_qr, estado, observaciones,
    txn_ts AS fecha_proceso
FROM distinct_changes
WHERE op IN ('INSERT', 'UPDATE')

SELECT
    id_transaccion, prefijo, numero, xml_texto, xml_cufe, estado, observaciones,
    id_transaccion IN (SELECT id_transaccion FROM document_changes WHERE txn_ts >= '2023-02-01')
        AS changed_since
FROM document_changes
WHERE txn_ts < '2023-02-01'
QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY seq DESC) = 1 AND op <> 'DELETE'

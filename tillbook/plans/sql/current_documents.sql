SELECT * EXCLUDE (seq, op, txn_id, txn_ts)
FROM document_changes
QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY seq DESC) = 1 AND op <> 'DELETE'

SELECT DISTINCT txn_id, id_transaccion::VARCHAR AS payload, 'new_document' AS channel
FROM document_changes
WHERE op = 'INSERT' OR (op = 'UPDATE' AND estado IN (1, 7))

WITH submitted AS (
    SELECT envio_id, id_transaccion AS claimed FROM document_inbox WHERE formato = 'JSON'
), taken AS (
    SELECT id_transaccion AS id FROM json_documents UNION ALL SELECT claimed FROM submitted
)
SELECT
    envio_id,
    (SELECT coalesce(max(id), 0) FROM taken) + row_number() OVER (ORDER BY envio_id)
        AS id_transaccion
FROM submitted
WHERE claimed IS NULL

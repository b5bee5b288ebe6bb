-- uses: keyed_documents
WITH claims AS (
    SELECT 'ticket' AS ground, [fecha, almacen, terminal, trx] AS claim, * FROM keyed_documents
    UNION ALL SELECT 'number', [prefijo, numero], * FROM keyed_documents
    UNION ALL SELECT 'code', [xml_cufe], * FROM keyed_documents WHERE xml_cufe <> ''
)
SELECT
    ground, id_transaccion,
    first_value(id_transaccion) OVER agreeing AS original_id,
    count(*) OVER (PARTITION BY ground, claim) AS copies,
    xml_texto = first_value(xml_texto) OVER agreeing AS same_payload
FROM claims
WINDOW agreeing AS (PARTITION BY ground, claim ORDER BY estado <> 3, id_transaccion)
QUALIFY id_transaccion <> original_id

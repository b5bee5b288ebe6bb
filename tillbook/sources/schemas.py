"""DDL schemas for the source tables."""

SCHEMAS = {
    "pos_scans": """
        fecha_pos string, almacen_pos string, term string, trx string, codigo string,
        cantidad decimal(18,4), precio decimal(18,4), descuento decimal(18,4),
        iva decimal(18,4), neto decimal(18,4), porcentaje decimal(5,2), indicat3 string,
        remision string, rec1 string, family string, desc_iva string, hora_pos string,
        fecha_hora timestamp_ntz, fecha_carga timestamp_ntz
    """,
    "tenders": """
        fecha_pos string, almacen_pos string, terminal string, transaccion string,
        medio_pago string, valor decimal(18,4), numero_cliente string, cuotas string,
        hora_pos string, fecha_hora timestamp_ntz, fecha_carga timestamp_ntz
    """,
    "fiscal_numbers": """
        fecha_pos string, almacen_pos string, nro_terminal string, nro_transaccion string,
        consecutivo_fiscal string, prefijo string, resolucion string, fecha_ini string,
        fecha_fin string, rango_ini string, rango_fin string, fecha_carga timestamp_ntz
    """,
    "products": "prd_code string, prd_desc string",
    "stores": "numero string, prefijo string",
    "tender_types": "tipovariedad string, descripcion string, codigo_dian string",
    "authority_codes": "codigo string, descripcion string",
    "customer_registry": "cedula string",
    "new_customers": "numero_documento string",
    "json_documents": """
        id_transaccion bigint, prefijo string, consecutivo string, json_texto string,
        fecha_pos timestamp_ntz, transaccion string, terminal string, tienda_pos string
    """,
    "document_changes": """
        seq bigint, op string, txn_id bigint, txn_ts timestamp_ntz, id_transaccion bigint,
        prefijo string, numero string, xml_texto string, xml_cufe string, xml_qr string,
        fecha_pos timestamp_ntz, transaccion string, terminal string, tienda_pos string,
        estado smallint, observaciones string, fecha_proceso timestamp_ntz
    """,
    "document_inbox": """
        envio_id bigint, formato string, id_transaccion bigint, prefijo string, numero string,
        texto string, xml_cufe string, xml_qr string, fecha_pos timestamp_ntz,
        transaccion string, terminal string, tienda_pos string, estado int,
        observaciones string, fecha_proceso timestamp_ntz
    """,
    "refund_links": """
        enlace_id bigint, fecha_pos string, almacen_pos string, terminal string,
        transaccion string, fecha_venta string, almacen_venta string, terminal_venta string,
        transaccion_venta string, motivo string, fecha_carga timestamp_ntz
    """,
}

# Ticket key columns of each POS feed: date, store, till and transaction.
TICKET_COLUMNS = {
    "pos_scans": ("fecha_pos", "almacen_pos", "term", "trx"),
    "tenders": ("fecha_pos", "almacen_pos", "terminal", "transaccion"),
    "fiscal_numbers": ("fecha_pos", "almacen_pos", "nro_terminal", "nro_transaccion"),
}
FEEDS = tuple(TICKET_COLUMNS)

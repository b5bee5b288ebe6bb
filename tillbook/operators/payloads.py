"""Parse stored JSON and XML invoices into typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import parse_amount
from tillbook.functions.payloads import (
    is_json_object,
    parse_json_invoice_lines,
    get_variant_array,
    get_variant_string,
    parse_xml_invoice_fields,
)
from tillbook.functions.records import is_true, to_struct

# Map output columns to their JSON keys in an invoice line and in its first tax entry.
LINE_KEYS = {
    "line_id": "lineId",
    "codigo": "idStandardItemIdentificationValue",
    "description": "lineItemDescription",
    "quantity": "invoicedQuantityValue",
    "line_amount": "lineExtensionAmountInvoiceLineValue",
}
TAX_KEYS = {"tax_scheme_id": "taxSchemeId", "tax_amount": "taxAmountValue"}
AMOUNT_COLUMNS = ("quantity", "line_amount", "tax_amount")


def shred_json_invoices(documents: DataFrame) -> DataFrame:
    """Flatten ``json_texto`` into one row per invoice line, skipping malformed or unexpected input.

    Spark's parser rejects duplicate keys, deep nesting and very long numbers. Only the payloads it
    rejects fall back to the Python parser.
    """
    raw_json = F.col("json_texto")
    line = F.col("line")
    is_single_invoice = raw_json.rlike(r"\A\s*\{")
    json_array = F.when(
        is_single_invoice, F.concat(F.lit("["), raw_json, F.lit("]"))
    ).otherwise(raw_json)
    unparsed_json = F.when(F.isnull("parsed"), raw_json)
    fields = {
        "invoice_pos": F.col("invoice_index") + 1,
        "line_pos": F.col("line_index") + 1,
        "invoice_id": F.col("invoice_id"),
        **{
            name: get_variant_string(line, f"$.{key}")
            for name, key in LINE_KEYS.items()
        },
        **{
            name: get_variant_string(line, f"$.taxes[0].{key}")
            for name, key in TAX_KEYS.items()
        },
    }
    from_spark = F.when(is_json_object(line), F.array(to_struct(fields)))
    return (
        documents.withColumn("parsed", F.try_parse_json(json_array))
        .select(
            "id_transaccion",
            "parsed",
            F.explode(F.array(unparsed_json)).alias("refused"),
        )
        .select(
            "id_transaccion",
            parse_json_invoice_lines(F.col("refused"), LINE_KEYS, TAX_KEYS).alias(
                "from_python"
            ),
            F.posexplode_outer(get_variant_array(F.col("parsed"))).alias(
                "invoice_index", "invoice"
            ),
        )
        .withColumn("invoice_id", get_variant_string(F.col("invoice"), "$.invoiceId"))
        .withColumn("lines", get_variant_array(F.col("invoice"), "$.lines"))
        .select("*", F.posexplode_outer("lines").alias("line_index", "line"))
        .select("id_transaccion", F.inline(F.coalesce("from_python", from_spark)))
        .withColumns({name: parse_amount(F.col(name)) for name in AMOUNT_COLUMNS})
    )


def with_xml_fields(documents: DataFrame) -> DataFrame:
    """Add the main fields of ``xml_texto``, and flag whether its ID and date match the row's."""
    parsed = F.col("_parsed")
    is_readable = parsed["line_count"].isNotNull()
    expected_id = F.concat("prefijo", "numero")
    expected_date = F.col("fecha_pos").cast("date").cast("string")
    fields = {
        "readable": is_readable,
        "invoice_id": parsed["invoice_id"],
        "issue_date": parsed["issue_date"],
        "customer": parsed["customer"],
        "total_amount": parse_amount(parsed["total_amount"]),
        "line_count": parsed["line_count"],
        "id_agrees": F.when(is_readable, is_true(parsed["invoice_id"] == expected_id)),
        "date_agrees": F.when(
            is_readable, is_true(parsed["issue_date"] == expected_date)
        ),
    }
    parsed_documents = documents.withColumn(
        "_parsed", parse_xml_invoice_fields(F.col("xml_texto"))
    )
    return parsed_documents.withColumns(fields).drop("_parsed")


def extract_xml_fields(documents: DataFrame) -> DataFrame:
    """Return each document's ID and the columns added by ``with_xml_fields``."""
    input_columns = ("prefijo", "numero", "fecha_pos", "xml_texto")
    return with_xml_fields(documents.select("id_transaccion", *input_columns)).drop(
        *input_columns
    )

"""Reconcile stored invoices against till data and against each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TICKET_KEY, document_ticket_key
from tillbook.functions.money import EXACT_TYPE, exact, total
from tillbook.functions.records import to_map, alias_columns
from tillbook.functions.text import fingerprint
from tillbook.operators.changes import DOCUMENT_ID, current_documents
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.payloads import with_xml_fields
from tillbook.reports.numbering import get_assigned_numbers
from tillbook.reports.tills import TOLERANCE


def reconcile_documents(
    fiscal_numbers: DataFrame, json_documents: DataFrame, xml_documents: DataFrame
) -> DataFrame:
    """Return ticket counts, document counts and a reconciliation status per invoice number."""

    def select_document_keys(documents: DataFrame, serial_col: str) -> DataFrame:
        invoice_id = F.concat("prefijo", serial_col).alias("invoice_id")
        return documents.select(invoice_id, *alias_columns(document_ticket_key()))

    sources = {
        "fiscal": get_assigned_numbers(fiscal_numbers).select(
            "invoice_id", *TICKET_KEY
        ),
        "json": select_document_keys(json_documents, "consecutivo"),
        "xml": select_document_keys(xml_documents, "numero"),
    }
    invoice_counts = (
        union_tables(df.withColumn(name, F.lit(True)) for name, df in sources.items())
        .groupBy("invoice_id", *TICKET_KEY)
        .agg(*(F.count(name).alias(name) for name in sources))
        .groupBy("invoice_id")
        .agg(
            F.count_if(F.col("fiscal") > 0).alias("fiscal_tickets"),
            F.sum("json").alias("json_count"),
            F.sum("xml").alias("xml_count"),
            F.bool_or(F.col("fiscal") == 0).alias("misfiled"),
        )
    )
    count_cols = ("fiscal_tickets", "json_count", "xml_count")
    status = (
        F.when(F.col("fiscal_tickets") == 0, "no_fiscal")
        .when(F.col("json_count") + F.col("xml_count") == 0, "no_document")
        .when(F.col("misfiled"), "wrong_ticket")
        .when(F.greatest(*count_cols) > 1, "repeated")
        .otherwise("ok")
    )
    return invoice_counts.select("invoice_id", *count_cols, status.alias("status"))


def find_duplicate_documents(
    changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find current documents with a duplicate ticket key, invoice number or unique code (CUFE).

    Each duplicate is compared only with its group's original, using the payload hash.
    """
    hashed_changes = changes.withColumn("xml_texto", fingerprint(F.col("xml_texto")))
    match_keys = {
        "ticket": F.array(*document_ticket_key().values()),
        "number": F.array("prefijo", "numero"),
        "code": F.when(F.col("xml_cufe") != "", F.array("xml_cufe")),
    }
    match_key_map = to_map(match_keys)
    document_keys = (
        current_documents(hashed_changes)
        .select(
            DOCUMENT_ID,
            "estado",
            "xml_texto",
            F.explode(match_key_map).alias("ground", "value"),
        )
        .filter(F.col("value").isNotNull())
    )
    accepted_first = (F.col("estado") != rules.accepted_status).alias("unaccepted")
    duplicate_groups = (
        document_keys.groupBy("ground", "value")
        .agg(
            F.min(F.struct(accepted_first, DOCUMENT_ID, "xml_texto")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    original = F.col("original")
    return (
        join_lookup(document_keys, duplicate_groups, ["ground", "value"], "inner")
        .filter(F.col(DOCUMENT_ID) != original[DOCUMENT_ID])
        .select(
            "ground",
            DOCUMENT_ID,
            original[DOCUMENT_ID].alias("original_id"),
            "copies",
            (F.col("xml_texto") == original["xml_texto"]).alias("same_payload"),
        )
    )


def reconcile_xml_amounts(documents: DataFrame, tenders: DataFrame) -> DataFrame:
    """Find XML invoices whose stated total does not match their ticket's tender total."""
    pruned_documents = documents.drop(
        "xml_cufe", "xml_qr", "observaciones", "fecha_proceso"
    )
    invoice_totals = (
        with_xml_fields(pruned_documents)
        .filter(F.col("total_amount").isNotNull())
        .select(
            DOCUMENT_ID, *alias_columns(document_ticket_key()), "estado", "total_amount"
        )
    )
    tender_totals = tenders.groupBy(*TICKET_KEY).agg(
        total("valor", EXACT_TYPE).alias("tender_total")
    )
    difference = exact(F.col("total_amount") - F.col("tender_total"))
    return (
        join_lookup(invoice_totals, tender_totals, TICKET_KEY)
        .select(*invoice_totals.columns, "tender_total", difference.alias("difference"))
        .filter(F.col("difference").isNull() | (F.abs("difference") > TOLERANCE))
    )

"""Issues the backlog of pending XML invoices for eligible customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import to_business_date, parse_business_date
from tillbook.functions.fiscal import invoice_id, serial
from tillbook.functions.keys import TICKET_KEY, document_ticket_key
from tillbook.functions.records import alias_columns
from tillbook.functions.text import exceeds_length
from tillbook.functions.xml import build_invoice_xml
from tillbook.jobs.xml_store import (
    BACKLOG,
    initialize_store,
    read_documents,
    record_writes,
)
from tillbook.operators.changes import DOCUMENT_ID, INSERT
from tillbook.operators.invoices import invoice_register, invoice_summaries
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.ordering import with_sequence_number
from tillbook.operators.tickets import assemble_tickets
from tillbook.operators.validation import WIDTHS
from tillbook.sources.output import OutputFolder, Table
from tillbook.sources.partitions import BY_BUSINESS_MONTH
from tillbook.sources.scratch import staged
from tillbook.sources.tables import PointOfSale

ISSUED = "issued"
ISSUED_TICKETS = Table("backlog_issued", BY_BUSINESS_MONTH)
DEFERRED_TICKETS = Table("backlog_set_aside")


def issue_backlog(
    backlog: DataFrame,
    sales: PointOfSale,
    history: DataFrame,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a document, log entry and notification for each issuable ticket in ``backlog``.

    The table is initialized from the change feed ``history``. A ticket is deferred and retried on
    the next run if it does not have exactly one invoice (``no_invoice``, ``several``), violates
    the table's constraints (``invalid``) or has a duplicate invoice number (``number_taken``).
    Returns the ``outcome`` of all tickets issued so far and of those deferred by this run.
    """
    with output.commit() as commit:
        last_id = initialize_store(commit, history)
        documents = read_documents(commit)
        existing_keys = documents.select(*alias_columns(document_ticket_key()))
        missing_keys = backlog.select(*TICKET_KEY).join(
            existing_keys, list(TICKET_KEY), "left_anti"
        )
        pending = staged(commit.unseen(ISSUED_TICKETS, missing_keys, TICKET_KEY))
        outcomes = staged(_assign_outcomes(pending, sales, documents, rules))

        is_issued = F.col("outcome") == ISSUED
        issued = with_sequence_number(outcomes.filter(is_issued), DOCUMENT_ID, last_id)
        receipt_columns = (
            DOCUMENT_ID,
            "invoice_id",
            "payable_amount",
            "xml_texto",
            "fecha_pos",
        )
        record_writes(commit, staged(_to_insert_records(issued, rules)), BACKLOG, rules)
        commit.append(
            ISSUED_TICKETS, issued.select(*TICKET_KEY, "outcome", *receipt_columns)
        )
        commit.replace(
            DEFERRED_TICKETS, outcomes.filter(~is_issued).select(*TICKET_KEY, "outcome")
        )
    return union_tables([commit.read(ISSUED_TICKETS), commit.read(DEFERRED_TICKETS)])


def _assign_outcomes(
    pending: DataFrame, sales: PointOfSale, documents: DataFrame, rules: Rules
) -> DataFrame:
    """Return each pending ticket with its ``outcome`` and the fields of its first invoice."""
    tickets = staged(
        assemble_tickets(
            sales.of_tickets(_include_number_conflicts(pending, sales)), rules
        )
    )
    assigned_ids = (
        invoice_register(tickets, rules).select(*TICKET_KEY, "invoice_id").distinct()
    )
    duplicate_ids = (
        assigned_ids.groupBy("invoice_id")
        .count()
        .filter(F.col("count") > 1)
        .select("invoice_id")
    )
    taken_ids = duplicate_ids.union(
        documents.select(F.concat("prefijo", "numero"))
    ).distinct()

    invoice = F.get("invoices", 0)
    summary = F.get(invoice_summaries(rules), 0)
    columns = {
        **{
            name: summary[name] for name in ("invoice_id", "customer", "payable_amount")
        },
        "prefijo": invoice["number"]["prefijo"],
        "numero": serial(invoice["number"].getField),
        "fecha_pos": _document_timestamp(invoice["header"]["fecha_hora"]),
    }
    is_incomplete = (
        F.isnull("invoice_id") | F.isnull("payable_amount") | F.isnull("fecha_pos")
    )
    prefix_too_long = exceeds_length(F.col("prefijo"), WIDTHS["prefijo"])
    store_too_long = exceeds_length(F.col("almacen"), WIDTHS["tienda_pos"])
    outcome = (
        F.when(invoice.isNull(), "no_invoice")
        .when(F.size("invoices") > 1, "several")
        .when(is_incomplete | prefix_too_long | store_too_long, "invalid")
        .when(F.col("taken"), "number_taken")
        .otherwise(ISSUED)
    )
    candidates = pending.join(tickets, list(TICKET_KEY), "left").withColumns(columns)
    return join_lookup(
        candidates, taken_ids.withColumn("taken", F.lit(True)), ["invoice_id"]
    ).select(
        *TICKET_KEY,
        outcome.alias("outcome"),
        *columns,
        build_invoice_xml(F.col, rules).alias("xml_texto")
    )


def _include_number_conflicts(pending: DataFrame, sales: PointOfSale) -> DataFrame:
    """Return the keys to assemble: only pending tickets and those sharing their invoice numbers."""
    assigned_ids = sales.fiscal_numbers.select(
        *TICKET_KEY, invoice_id(F.col).alias("invoice_id")
    )
    pending_ids = (
        assigned_ids.join(pending, list(TICKET_KEY), "left_semi")
        .select("invoice_id")
        .distinct()
    )
    conflicts = join_lookup(
        assigned_ids, pending_ids, ["invoice_id"], "left_semi"
    ).select(*TICKET_KEY)
    return staged(pending.union(conflicts).distinct())


def _document_timestamp(sold_at: Column) -> Column:
    """Return the sale timestamp, or the start of the business date if the dates differ.

    The fallback preserves the ticket key. Returns null if the sale timestamp is null or the
    business date is invalid.
    """
    midnight = parse_business_date(F.col("fecha")).cast("timestamp_ntz")
    is_same_date = to_business_date(sold_at) == to_business_date(midnight)
    return F.when(is_same_date, sold_at).when(~is_same_date, midnight)


def _to_insert_records(issued: DataFrame, rules: Rules) -> DataFrame:
    """Convert documents to insert records, using each document ID as its own transaction ID."""
    null_string = F.lit(None).cast("string")
    columns = {
        **dict.fromkeys(("seq", "txn_id", DOCUMENT_ID), F.col(DOCUMENT_ID)),
        **dict.fromkeys(("txn_ts", "fecha_proceso"), F.localtimestamp()),
        **dict.fromkeys(("xml_cufe", "xml_qr", "observaciones"), null_string),
        "op": F.lit(INSERT),
        "prefijo": F.substring("prefijo", 1, WIDTHS["prefijo"]),
        "transaccion": F.col("trx"),
        "tienda_pos": F.col("almacen"),
        "estado": F.lit(rules.ready_status).cast("smallint"),
        "held_seq": F.lit(None).cast("bigint"),
        "held_revision": F.lit(None).cast("int"),
    }
    return issued.select(
        "numero", "xml_texto", "fecha_pos", "terminal", *alias_columns(columns)
    )

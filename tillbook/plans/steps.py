"""Intermediate results for each step of the invoice and document storage pipelines.

Use these plans to trace an incorrect invoice to the step that introduced the error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions import fiscal, headers
from tillbook.functions.dates import format_iso_date
from tillbook.functions.document import DocumentLayout
from tillbook.functions.keys import TICKET_KEY, ticket_key
from tillbook.functions.lines import MANDATE_GOODS, OWN_GOODS
from tillbook.functions.money import amount_text, exact
from tillbook.functions.payloads import JSON, XML
from tillbook.functions.records import matching_labels, alias_columns
from tillbook.functions.styles import TEXT_STYLE
from tillbook.functions.totals import GOODS_AMOUNTS, allowance_total
from tillbook.jobs import inbox
from tillbook.jobs.json_documents import JSON_DOCUMENTS, store_json_invoices
from tillbook.jobs.xml_documents import load_xml_documents
from tillbook.jobs.xml_store import read_documents
from tillbook.operators import changes, context, lines, tenders, totals, validation
from tillbook.operators.changes import DOCUMENT_ID
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.skew import Groups
from tillbook.plans import blocks
from tillbook.plans.common import (
    open_output,
    read_changes,
    read_consolidated_lines,
    read_sales,
    read_sold_lines,
    read_tables,
)
from tillbook.sources.schemas import TICKET_COLUMNS
from tillbook.sources.tables import (
    LOOKUP_TABLES,
    PointOfSale,
    read_fiscal_numbers,
    read_scans,
    read_table,
    read_tenders,
)

_TICKET_LINE_KEY = (*TICKET_KEY, *lines.LINE_KEY)
_DIMENSIONS = (*LOOKUP_TABLES, "authority_codes", "customer_registry", "new_customers")


def scan_sale_lines(
    spark: SparkSession, folder: str, landed: str | None = None
) -> DataFrame:
    """Read the raw or ``landed`` item scans, keyed by ticket."""
    return (
        read_sales(spark, folder, landed).scans if landed else read_scans(spark, folder)
    )


def scan_tenders(
    spark: SparkSession, folder: str, landed: str | None = None
) -> DataFrame:
    """Read the raw or ``landed`` tenders, keyed by ticket."""
    return (
        read_sales(spark, folder, landed).tenders
        if landed
        else read_tenders(spark, folder)
    )


def scan_fiscal_numbers(
    spark: SparkSession, folder: str, landed: str | None = None
) -> DataFrame:
    """Read the raw or ``landed`` fiscal numbers, keyed by ticket."""
    if landed:
        return read_sales(spark, folder, landed).fiscal_numbers
    return read_fiscal_numbers(spark, folder)


def scan_dimension(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Union all lookup tables and registries, tagging each row with its ``table_name``.

    Columns missing from a table are null. If ``name`` is set, return only that table, unchanged.
    """
    if name is not None:
        return read_table(spark, folder, name)
    return union_tables(
        read_table(spark, folder, table).select(F.lit(table).alias("table_name"), "*")
        for table in _DIMENSIONS
    )


def normalise_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map each feed's distinct raw till and transaction values to their normalised ticket keys."""
    key_mappings = (
        read_table(spark, folder, feed).select(
            F.lit(feed).alias("source"),
            F.col(columns[2]).alias("raw_till"),
            F.col(columns[3]).alias("raw_transaction"),
            *alias_columns(ticket_key(*map(F.col, columns))),
        )
        for feed, columns in TICKET_COLUMNS.items()
    )
    return union_tables(key_mappings).dropna().distinct()


def strip_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's price and discount, with and without VAT."""
    amount_columns = ("precio", "descuento", "gross", "discount")
    return read_consolidated_lines(spark, folder).select(
        *_TICKET_LINE_KEY, *amount_columns
    )


def format_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Format each line's quantity and amounts as they appear on an invoice."""
    amount_columns = ("cantidad", "precio", "descuento", "iva", "neto")
    formatted_amounts = {name: amount_text(F.col(name)) for name in amount_columns}
    return read_consolidated_lines(spark, folder).select(
        *_TICKET_LINE_KEY, *alias_columns(formatted_amounts)
    )


def describe_products(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per line and matching product catalogue description."""
    return read_sold_lines(spark, folder, rules).select(
        *_TICKET_LINE_KEY, "description"
    )


def classify_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each line as own or mandate goods, and flag VAT-excluded and bag lines."""
    classified = lines.classify_lines(read_consolidated_lines(spark, folder), rules)
    return classified.select(
        *_TICKET_LINE_KEY, "indicat3", "kind", "vat_excluded", "is_bag"
    )


def number_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each line's sequence number within its ticket."""
    detail_lines = blocks.detail_lines(spark, folder, rules)
    return detail_lines.select(*TICKET_KEY, "line_no", "codigo", "description")


def own_invoice_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the printed invoice lines for the store's own goods."""
    detail_lines = blocks.detail_lines(spark, folder, rules)
    return lines.invoice_lines(detail_lines.filter(F.col("kind") == OWN_GOODS))


def mandate_invoice_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the printed invoice lines for third-party goods and the bag levy."""
    detail_lines = blocks.detail_lines(spark, folder, rules)
    return lines.invoice_lines(detail_lines.filter(F.col("kind") == MANDATE_GOODS))


def nest_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each printed line in the document schema, with nested tax and discount entries."""
    line_struct = DocumentLayout(TEXT_STYLE, rules).line(F.col).alias("line")
    printed_lines = lines.filter_printed_lines(
        blocks.detail_lines(spark, folder, rules)
    )
    return printed_lines.select(*TICKET_KEY, line_struct).select(*TICKET_KEY, "line.*")


def order_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's line IDs with their positions on the invoice."""
    ticket_groups = Groups.of(read_scans(spark, folder), TICKET_KEY)
    skew_splits = ticket_groups.parts(
        blocks.detail_lines(spark, folder, rules), again=True
    )
    ordered_lines = union_tables(
        lines.order_lines(split.rows, split.hot, split.partitions)
        for split in skew_splits
    )
    return ordered_lines.select(*TICKET_KEY, "position", "line_id")


def line_counts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the printed lines per ticket."""
    return totals.count_printed_lines(read_sold_lines(spark, folder, rules))


def tax_entries(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's tax summary in the document schema."""
    rate_totals = totals.compute_rate_totals(read_sold_lines(spark, folder, rules))
    tax_entry = (
        DocumentLayout(TEXT_STYLE, rules)
        .rate(F.struct(*rate_totals.columns))
        .alias("entry")
    )
    return rate_totals.select(*TICKET_KEY, tax_entry).select(*TICKET_KEY, "entry.*")


def classify_tenders(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each tender as a payment, an expense discount or a change adjustment."""
    classified = tenders.classify_tenders(read_tenders(spark, folder), rules)
    return classified.select(*TICKET_KEY, "medio_pago", "valor", "kind")


def name_tenders(spark: SparkSession, folder: str) -> DataFrame:
    """Join each tender to every tender type name that matches its code."""
    tender_types = read_table(spark, folder, "tender_types")
    named_tenders = tenders.join_tender_types(read_tenders(spark, folder), tender_types)
    return named_tenders.select(*TICKET_KEY, *tenders.PAYMENT_KEY, "valor")


def tender_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the amount paid per ticket and payment means."""
    tender_types = read_table(spark, folder, "tender_types")
    return tenders.compute_tender_totals(
        read_tenders(spark, folder), tender_types, rules
    )


def number_payments(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each payment means a sequence number within its ticket."""
    return tenders.with_payment_number(tender_totals(spark, folder, rules)).drop(
        "amount"
    )


def transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Format the key of each ticket with tenders as its back-office transaction ID."""
    tickets = read_tenders(spark, folder).select(*TICKET_KEY).distinct()
    return tickets.withColumn("transaction_id", headers.transaction_id(F.col))


def clean_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tender's customer number, with and without padding."""
    cleaned = tenders.with_customer(read_tenders(spark, folder))
    return cleaned.select(*TICKET_KEY, "numero_cliente", "customer")


def issue_timestamps(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive the invoice issue date and time from each tender."""
    timestamped_tenders = tenders.with_header_key(read_tenders(spark, folder), rules)
    return timestamped_tenders.select(
        *TICKET_KEY, format_iso_date(F.col("fecha")).alias("issue_date"), "issue_time"
    )


def _read_combined_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return totals.combine_totals(
        totals.compute_class_totals(read_sold_lines(spark, folder, rules))
    )


def combine_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return own-goods totals by class alongside mandate totals for each ticket with lines."""
    amounts = {
        f"{goods_type}_{name}": F.col(goods_type)[name]
        for goods_type in ("own", "mandate")
        for name in GOODS_AMOUNTS
    }
    class_totals = _read_combined_totals(spark, folder, rules).withColumn(
        "own", F.explode_outer("own")
    )
    return class_totals.select(*TICKET_KEY, "own.own_class", *alias_columns(amounts))


def allowance_base(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the gross amount used as the allowance base for each ticket with own goods."""
    own_goods_tickets = _read_combined_totals(spark, folder, rules).filter(
        F.size("own") > 0
    )
    return totals.with_allowance_base(own_goods_tickets).select(
        *TICKET_KEY, "allowance_base"
    )


def allowance_candidates(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each allowance's distinct candidate amounts, always including zero; the max is used."""
    tickets = allowance_base(spark, folder, rules).select(*TICKET_KEY)
    allowance_kinds = ["expense", "change"]
    zero_candidates = tickets.select(
        *TICKET_KEY, F.explode(F.lit(allowance_kinds)), exact(F.lit(0))
    )
    allowance_tenders = classify_tenders(spark, folder, rules).filter(
        F.col("kind").isin(allowance_kinds)
    )
    tender_candidates = allowance_tenders.join(
        tickets, list(TICKET_KEY), "left_semi"
    ).select(*TICKET_KEY, "kind", "valor")
    return tender_candidates.union(zero_candidates).distinct()


def expense_allowance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's largest discount booked as an expense."""
    allowances = blocks.document_allowances(spark, folder, rules)
    return allowances.filter(F.col("kind") == "expense").drop("kind")


def change_allowance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's largest change adjustment."""
    allowances = blocks.document_allowances(spark, folder, rules)
    return allowances.filter(F.col("kind") == "change").drop("kind")


def allowance_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the expense and change allowances for each ticket with own goods."""
    own_goods_tickets = _read_combined_totals(spark, folder, rules).filter(
        F.size("own") > 0
    )
    ticket_allowances = totals.with_allowances(
        own_goods_tickets, read_tenders(spark, folder), rules
    )
    return ticket_allowances.select(
        *TICKET_KEY, allowance_total(F.col("allowances")).alias("allowance_total")
    )


def resolution_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Format the invoice's legal resolution note for each fiscal number row."""
    note = fiscal.format_resolution_note(F.col).alias("resolution_notes")
    return read_fiscal_numbers(spark, folder).select(*TICKET_KEY, note)


def attach_context(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join totals to every matching invoice number and store row, including withheld tickets."""
    return context.attach_context(
        blocks.monetary_totals(spark, folder, rules),
        read_fiscal_numbers(spark, folder),
        read_table(spark, folder, "stores"),
        rules,
    )


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List each submission's column rule violations and flag duplicate IDs within a format."""
    submissions = read_table(spark, folder, "document_inbox")
    document_key = ["formato", DOCUMENT_ID]
    duplicate_keys = (
        submissions.groupBy(*document_key).count().filter(F.col("count") > 1)
    )
    return join_lookup(submissions, duplicate_keys, document_key).select(
        inbox.SUBMISSION_ID,
        F.sort_array(matching_labels(validation.broken_column_rules())).alias(
            "reasons"
        ),
        F.col("count").isNotNull().alias("repeated_id"),
    )


def _check_payloads(spark: SparkSession, folder: str, payload_format: str) -> DataFrame:
    submissions = read_table(spark, folder, "document_inbox")
    validation_results = validation.check_payloads(
        submissions.filter(F.col("formato") == payload_format)
    )
    return validation_results.select(inbox.SUBMISSION_ID, "well_formed")


def check_json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each JSON submission's payload is exactly one JSON value."""
    return _check_payloads(spark, folder, JSON)


def check_xml_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each XML submission's payload is well-formed."""
    return _check_payloads(spark, folder, XML)


def assign_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign IDs to JSON submissions without one, starting above all stored and submitted IDs."""
    submissions, existing_documents = read_tables(
        spark, folder, "document_inbox", "json_documents"
    )
    ids = submissions.filter(F.col("formato") == JSON).select(
        inbox.SUBMISSION_ID, DOCUMENT_ID
    )
    return inbox.with_new_ids(
        ids.filter(F.isnull(DOCUMENT_ID)), inbox.highest_id(existing_documents, ids)
    )


def write_json_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert new invoices into the JSON document table and return the full table."""
    output_folder = open_output(spark, output)
    existing_documents = read_table(spark, folder, "json_documents")
    store_json_invoices(
        PointOfSale.read(spark, folder), existing_documents, output_folder, rules
    )
    return output_folder.read(JSON_DOCUMENTS)


def write_xml_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the submissions to the XML document table and return the full table."""
    output_folder = open_output(spark, output)
    submissions, history = read_tables(
        spark, folder, "document_inbox", "document_changes"
    )
    load_xml_documents(submissions, history, output_folder, rules)
    return read_documents(output_folder.snapshot())


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected contents of the streaming audit log in a single batch."""
    return changes.build_audit_log(read_changes(spark, folder)).distinct()


def collapse_notifications(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the expected contents of the deduplicated notification stream in a single batch."""
    return changes.deduplicate_notifications(
        changes.build_notifications(read_changes(spark, folder), rules)
    )

"""Plans that load, query and track the status of stored JSON and XML invoices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.jobs import extracts, json_documents, xml_backlog, xml_documents
from tillbook.operators import changes, payloads, validation
from tillbook.plans.common import open_output, read_changes, read_registry, read_tables
from tillbook.reports import customers, documents, workflow
from tillbook.sources.tables import (
    PointOfSale,
    read_fiscal_numbers,
    read_table,
    read_tenders,
)

MONTH_END_CLOSE = datetime(2023, 2, 1)


def _read_current_documents(spark: SparkSession, folder: str) -> DataFrame:
    return changes.current_documents(read_changes(spark, folder))


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each submitted document and list all of its constraint violations."""
    validated = validation.validate_documents(
        read_table(spark, folder, "document_inbox")
    )
    return validated.select("envio_id", "valid", "reasons")


def load_json_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store valid JSON submissions under unique IDs and return each submission's outcome."""
    inbox, stored_documents = read_tables(
        spark, folder, "document_inbox", "json_documents"
    )
    return json_documents.load_json_documents(
        inbox, stored_documents, open_output(spark, output)
    )


def load_xml_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert valid XML submissions and return each submission's outcome."""
    inbox, change_feed = read_tables(
        spark, folder, "document_inbox", "document_changes"
    )
    return xml_documents.load_xml_documents(
        inbox, change_feed, open_output(spark, output), rules
    )


def shred_json_invoices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the lines of the stored JSON invoices as a typed table."""
    stored_documents = read_table(spark, folder, "json_documents")
    return extracts.write_stored_invoice_lines(
        stored_documents, open_output(spark, output)
    )


def extract_xml_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main fields of each current XML invoice and check them against its table row."""
    return payloads.extract_xml_fields(_read_current_documents(spark, folder))


def documents_as_of(
    spark: SparkSession, folder: str, moment: datetime = MONTH_END_CLOSE
) -> DataFrame:
    """Return a point-in-time snapshot of the XML invoice table as of ``moment``."""
    return changes.get_documents_as_of(read_changes(spark, folder), moment)


def document_status_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each document's status history with start and end timestamps."""
    return extracts.write_status_history(
        read_changes(spark, folder), open_output(spark, output)
    )


def document_content_changes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find updates that changed an invoice's number, payload or unique code."""
    return changes.find_content_changes(read_changes(spark, folder), rules)


def status_transition_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report status transition counts and durations per store."""
    return workflow.compute_status_transition_times(read_changes(spark, folder))


def daily_status_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents per store and status at the end of each day."""
    return workflow.compute_daily_status_backlog(read_changes(spark, folder))


def acceptance_delay_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the time from sale to acceptance per store and month."""
    return workflow.build_acceptance_delay_report(read_changes(spark, folder), rules)


def rejection_causes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise XML invoice rejections by cause, including how many were later accepted."""
    return workflow.summarise_rejection_causes(read_changes(spark, folder), rules)


def document_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile tickets against stored documents by invoice number."""
    return documents.reconcile_documents(
        read_fiscal_numbers(spark, folder),
        read_table(spark, folder, "json_documents"),
        _read_current_documents(spark, folder),
    )


def duplicate_documents(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find current XML invoices with a duplicate ticket, invoice number or unique code."""
    return documents.find_duplicate_documents(read_changes(spark, folder), rules)


def xml_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find XML invoices whose total differs from the amount collected at the point of sale."""
    return documents.reconcile_xml_amounts(
        _read_current_documents(spark, folder), read_tenders(spark, folder)
    )


def uninvoiced_tickets(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find eligible customers' tickets that have no XML invoice yet."""
    return customers.uninvoiced_tickets(
        read_tenders(spark, folder),
        read_fiscal_numbers(spark, folder),
        read_changes(spark, folder),
        read_registry(spark, folder),
        rules,
    )


def issue_xml_backlog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write an XML invoice, log entry and notification for each uninvoiced ticket that qualifies."""
    return xml_backlog.issue_backlog(
        uninvoiced_tickets(spark, folder, rules),
        PointOfSale.read(spark, folder),
        read_changes(spark, folder),
        open_output(spark, output),
        rules,
    )

"""Run each streaming job until all available files are processed, and return its result table.

Rerunning a plan with the same ``output`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.jobs import xml_documents, xml_store
from tillbook.plans.common import open_output, read_registry, read_tables
from tillbook.sources.schemas import FEEDS
from tillbook.sources.tables import PointOfSale, stream_table, with_ticket_key
from tillbook.streaming import alerts, customers, documents, invoices, sessions, vat
from tillbook.streaming.runner import await_all


def _stream_changes(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "document_changes")


def _stream_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return with_ticket_key(stream_table(spark, folder, feed), feed)


def document_audit_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the append-only audit log of XML invoice inserts and updates."""
    sink = open_output(spark, output)
    documents.start_audit_log(_stream_changes(spark, folder), sink).awaitTermination()
    return xml_store.read_audit_log(sink).drop("origin")


def new_document_feed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    horizon: int = documents.WATERMARK_DELAY_TRANSACTIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the notifications for XML invoices that are new or ready to be sent.

    Duplicates within the last ``horizon`` transactions are detected without scanning the feed.
    """
    sink = open_output(spark, output)
    changes = _stream_changes(spark, folder)
    documents.start_document_feed(
        changes, sink, rules=rules, horizon=horizon
    ).awaitTermination()
    return sink.read(xml_store.DOCUMENT_FEED).drop("origin")


def current_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the change stream and return the latest snapshot of the XML invoice table."""
    sink = open_output(spark, output)
    documents.start_current_documents(
        _stream_changes(spark, folder), sink
    ).awaitTermination()
    return xml_store.read_documents(sink.snapshot())


def xml_document_store(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply changes, then submissions, to a shared table, log and feed; return a per-id report."""
    sink = open_output(spark, output)
    changes = _stream_changes(spark, folder)
    await_all(
        documents.start_current_documents(changes, sink),
        documents.start_audit_log(changes, sink),
        documents.start_document_feed(changes, sink, rules=rules),
    )
    submissions, history = read_tables(
        spark, folder, "document_inbox", "document_changes"
    )
    xml_documents.load_xml_documents(submissions, history, sink, rules)
    return xml_store.build_store_report(sink)


def stream_stalled_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return an alert for each document not picked up within an hour of its notification."""
    sink = open_output(spark, output)
    alerts.start_stalled_documents(
        _stream_changes(spark, folder), sink, rules=rules
    ).awaitTermination()
    return sink.read(alerts.STALLED_DOCUMENTS)


def stream_retry_bursts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the one-hour windows with a high number of document retries."""
    sink = open_output(spark, output)
    alerts.start_retry_bursts(
        _stream_changes(spark, folder), sink, rules=rules
    ).awaitTermination()
    return alerts.read_retry_bursts(sink)


def stream_range_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return alerts for authorisations reaching 80, 90 and 100 percent of their number range."""
    sink = open_output(spark, output)
    fiscal_numbers = stream_table(spark, folder, "fiscal_numbers")
    alerts.start_range_alerts(fiscal_numbers, sink).awaitTermination()
    return sink.read(alerts.RANGE_ALERTS)


def stream_invoices(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain the latest invoice JSON for each ticket and return its summary columns."""
    sink = open_output(spark, output)
    sales = PointOfSale.read(
        spark, folder, [_stream_feed(spark, folder, feed) for feed in FEEDS]
    )
    invoices.start_invoices(sales, sink, rules=rules).awaitTermination()
    return invoices.read_live_invoices(sink).drop("json_texto")


def stream_ticket_readiness(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report whether each ticket's scans, tenders and invoice number have arrived."""
    sink = open_output(spark, output)
    feeds = [_stream_feed(spark, folder, feed) for feed in FEEDS]
    invoices.start_ticket_readiness(*feeds, sink).awaitTermination()
    return invoices.read_ticket_readiness(sink)


def stream_hourly_vat(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the tax base, VAT and bag levy by hour, store and rate."""
    sink = open_output(spark, output)
    scans = stream_table(spark, folder, "pos_scans")
    vat_query = vat.start_hourly_vat(scans, sink, rules=rules)
    await_all(vat_query, vat.start_scan_quarantine(scans, sink))
    return sink.read(vat.HOURLY_VAT)


def stream_customer_eligibility(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one electronic invoice eligibility result per ticket and customer."""
    sink = open_output(spark, output)
    tenders = _stream_feed(spark, folder, "tenders")
    registry = read_registry(spark, folder)
    customers.start_customer_eligibility(
        tenders, registry, sink, rules=rules
    ).awaitTermination()
    return sink.read(customers.ELIGIBILITY_ANSWERS)


def approx_heavy_customers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the customer numbers that are used suspiciously often (heavy hitters)."""
    sink = open_output(spark, output)
    tenders = stream_table(spark, folder, "tenders")
    customers.start_heavy_customers(tenders, sink, rules=rules).awaitTermination()
    return customers.read_heavy_customers(sink)


def stream_till_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the activity sessions for each till."""
    sink = open_output(spark, output)
    sessions.start_till_sessions(
        _stream_feed(spark, folder, "tenders"), sink
    ).awaitTermination()
    return sink.read(sessions.TILL_SESSIONS)

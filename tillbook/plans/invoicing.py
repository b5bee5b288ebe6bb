"""Invoice-level plans: issuing, storage, backfills, corrections and credit notes."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TICKET_KEY, TicketSelection, ticket_key
from tillbook.functions.records import alias_columns
from tillbook.jobs import backfill, issue, json_documents, land, late
from tillbook.jobs.credit_notes import issue_credit_notes
from tillbook.operators import exceptions, invoices, refunds
from tillbook.operators.requests import process_invoice_requests
from tillbook.operators.tickets import assemble_tickets
from tillbook.plans.common import (
    open_output,
    read_registry,
    read_sales,
    read_scanned_lines,
    read_tickets,
)
from tillbook.reports import customers
from tillbook.sources.remote import read_remote_sales, remote_tables
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import (
    PointOfSale,
    collect_business_dates,
    check_schema,
    read_fiscal_numbers,
    read_table,
    read_tenders,
)

EXAMPLE_TICKET = TicketSelection(
    date="20230209", store="01", till="1", transaction="11"
)


def issue_invoices(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    date: str | None = None,
    store: str | None = None,
    landed: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write invoices as JSON, optionally filtered by date or store, and return their register.

    If ``landed`` is set, the feeds are read from that ``land_pos_history`` output folder.
    """
    sales = read_sales(spark, folder, landed, date=date)
    selection = TicketSelection(date, store)
    tickets = issue.issue_invoices(sales, open_output(spark, output), selection, rules)
    return invoices.invoice_register(tickets, rules)


def remote_invoices(
    spark: SparkSession,
    folder: str,
    url: str,
    output: str | None = None,
    date: str | None = None,
    store: str | None = None,
    till: str | None = None,
    transaction: str | None = None,
    scans_table: str = "pos_scans",
    tenders_table: str = "tenders",
    fiscal_table: str = "fiscal_numbers",
    stores_table: str = "stores",
    tender_types_table: str = "tender_types",
    connections: int = 8,
    settings: Mapping[str, str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Issue invoices directly from the point-of-sale database. Only products are read locally.

    ``settings`` holds connection properties such as ``user`` and ``password``.
    """
    table_names = {
        "table.pos_scans": scans_table,
        "table.tenders": tenders_table,
        "table.fiscal_numbers": fiscal_table,
        "table.stores": stores_table,
        "table.tender_types": tender_types_table,
    }
    tables = remote_tables(url, {**table_names, **(settings or {})}, connections)
    check_schema(spark, folder, "products")
    sales = read_remote_sales(
        tables, read_table(spark, folder, "products"), date, store
    )
    selection = TicketSelection(date, store, till, transaction)
    tickets = issue.issue_invoices(sales, open_output(spark, output), selection, rules)
    amount_columns = ("tax_amount", "line_extension", "tax_exclusive", "payable_amount")
    return invoices.invoice_register(tickets, amounts=amount_columns, rules=rules)


def credit_notes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a credit note per refund linked to an invoiced sale and return all refund statuses."""
    check_schema(spark, folder, "refund_links")
    sales = PointOfSale.read(spark, folder)
    links = read_table(spark, folder, "refund_links")
    statuses = issue_credit_notes(sales, links, open_output(spark, output), rules)
    return statuses.drop("reason", "sale")


def credit_note_balances(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each sale's remaining balance after each credit note and flag over-refunds."""
    check_schema(spark, folder, "refund_links")
    sales = PointOfSale.read(spark, folder)
    links = read_table(spark, folder, "refund_links")
    return refunds.compute_credit_note_balances(
        refunds.compute_refund_statuses(sales, links, rules), sales
    )


def invoice_json(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    landed: str | None = None,
) -> DataFrame:
    """Return a JSON array of invoices per invoiced ticket in the raw or ``landed`` feeds."""
    return invoices.invoices_to_json(read_tickets(spark, folder, rules, landed), rules)


def build_invoices(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    landed: str | None = None,
) -> DataFrame:
    """Build one nested row of formatted values per invoice from the raw or ``landed`` feeds."""
    return invoices.build_invoices(
        read_tickets(spark, folder, rules, landed), rules=rules
    )


def nested_invoice_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    date: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write invoices as a nested table with decimal amounts, partitioned by business date."""
    sales = PointOfSale.read(spark, folder)
    return issue.write_nested_invoices(sales, open_output(spark, output), date, rules)


def find_invoices(
    spark: SparkSession,
    folder: str,
    date: str | None = None,
    store: str | None = None,
    till: str | None = None,
    transaction: str | None = None,
    rules: Rules = DEFAULT_RULES,
    landed: str | None = None,
    url: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a ticket's invoices on demand. Omitted ticket key fields match any value.

    The feeds are read from ``folder``, from a ``land_pos_history`` output folder (``landed``), or
    from the database at ``url``, using the user, password and table names in ``settings``.
    """
    sales = read_sales(spark, folder, landed, url, settings, date, store)
    tickets = assemble_tickets(
        sales.select(TicketSelection(date, store, till, transaction)), rules
    )
    return invoices.invoices_with_documents(tickets, rules).select(
        *TICKET_KEY,
        "invoice_id",
        "customer",
        "line_count",
        "payable_amount",
        "document"
    )


def invoice_for_ticket(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the invoice for the example ticket. Use ``find_invoices`` for other tickets."""
    return find_invoices(spark, folder, **asdict(EXAMPLE_TICKET), rules=rules)


def request_invoice(
    spark: SparkSession,
    folder: str,
    date: str,
    store: str,
    till: str,
    transaction: str,
    landed: str | None = None,
    url: str | None = None,
    settings: Mapping[str, str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row with a ticket's invoice JSON, or the reason it has no invoice.

    The feed source is selected as in ``find_invoices``.
    """
    key = ticket_key(
        *(F.lit(value).cast("string") for value in (date, store, till, transaction))
    )
    sales = read_sales(
        spark, folder, landed, url, settings, [] if date is None else date, store
    )
    return process_invoice_requests(
        spark.range(1).select(*alias_columns(key)), sales, rules
    )


def answer_invoice_requests(
    spark: SparkSession,
    folder: str,
    landed: str | None = None,
    url: str | None = None,
    settings: Mapping[str, str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Process an invoice request for each refund link's original sale, as in ``request_invoice``.

    If neither ``landed`` nor ``url`` is set, the feeds are first landed on shared storage.
    """
    check_schema(spark, folder, "refund_links")
    if not (landed or url):
        landed = new_scratch_path(spark, "landed")
        land.land_feeds(spark, folder, open_output(spark, landed))
    requests = refunds.get_linked_sales(read_table(spark, folder, "refund_links"))
    sales = read_sales(
        spark, folder, landed, url, settings, collect_business_dates(requests)
    )
    return process_invoice_requests(requests, sales, rules).drop(*TICKET_KEY)


def ticket_exceptions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List every reason a ticket produces no invoice, a partial invoice or multiple invoices."""
    return exceptions.find_ticket_exceptions(
        read_scanned_lines(spark, folder, rules),
        read_tenders(spark, folder),
        read_fiscal_numbers(spark, folder),
        read_table(spark, folder, "stores"),
        rules,
    )


def eligible_customer_invoices(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return registered customers' invoices, flagging whether each is valid for sending."""
    return customers.build_eligible_customer_invoices(
        PointOfSale.read(spark, folder),
        read_table(spark, folder, "authority_codes"),
        read_registry(spark, folder),
        rules,
    )


def store_json_invoices(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    date: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert invoices missing from the JSON document table, optionally for a single date."""
    return json_documents.store_json_invoices(
        PointOfSale.read(spark, folder).select(TicketSelection(date)),
        read_table(spark, folder, "json_documents"),
        open_output(spark, output),
        rules,
    )


def backfill_invoices(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_date: str | None = None,
    last_date: str | None = None,
    days_per_step: int = backfill.DAYS_PER_BATCH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill invoices for a date range in resumable batches and return the completed dates."""
    sales = PointOfSale.read(spark, folder)
    return backfill.backfill_invoices(
        sales, open_output(spark, output), first_date, last_date, days_per_step, rules
    )


def merge_late_rows(
    spark: SparkSession,
    folder: str,
    output: str,
    since: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reissue tickets with late-arriving rows into an existing invoice folder and return them."""
    sales = PointOfSale.read(spark, folder)
    output_folder = open_output(spark, output)
    return late.rebuild_tickets(
        sales, output_folder, late.find_late_tickets(sales, since), rules
    )


def rebuild_late_tickets(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Issue invoices from on-time rows, merge late-arriving rows and summarise the changes."""
    sales = PointOfSale.read(spark, folder)
    output_folder = open_output(spark, output)
    issued_tickets = issue.issue_invoices(
        late.exclude_late_rows(sales), output_folder, rules=rules
    )
    late_tickets = late.find_late_tickets(sales)
    register_after = late.rebuild_tickets(sales, output_folder, late_tickets, rules)
    register_before = invoices.invoice_register(
        issued_tickets.transform(late.build_ticket_prefilter(late_tickets)), rules
    )
    return late.summarize_rebuild(late_tickets, register_before, register_after)


def land_pos_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    date: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Land the raw feeds, keyed by ticket and partitioned by business date; return control totals.

    The ``buckets`` value of the initial load sets the number of tasks used to build invoices.
    """
    output_folder = open_output(spark, output)
    land.land_feeds(spark, folder, output_folder, date, buckets)
    return land.control_totals(output_folder)

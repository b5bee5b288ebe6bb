"""Plans for tax and sales reports, till audits and invoice number audits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TICKET_KEY
from tillbook.jobs.extracts import write_reach_sketches
from tillbook.operators.changes import current_documents
from tillbook.operators.sketches import estimate_customer_reach
from tillbook.operators.skew import Groups
from tillbook.plans.common import (
    open_output,
    read_partitioned_scans,
    read_consolidated_lines,
    read_sold_lines,
    read_tables,
)
from tillbook.reports import audits, customers, numbering, sales, tax, tills
from tillbook.sources.remote import RemoteTable
from tillbook.sources.schemas import FEEDS
from tillbook.sources.tables import (
    read_feed,
    read_fiscal_numbers,
    read_scans,
    read_table,
    read_tenders,
)


def monthly_vat_return(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute taxable base and VAT by month, goods type and rate, separating sales and refunds."""
    stores = read_table(spark, folder, "stores")
    return tax.compute_monthly_vat_return(
        read_consolidated_lines(spark, folder), stores, rules
    )


def vat_return_reconciliation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split monthly VAT per store by invoice status: accepted, pending, rejected or uninvoiced."""
    stores, changes = read_tables(spark, folder, "stores", "document_changes")
    ticket_groups = Groups.of(read_scans(spark, folder), TICKET_KEY)
    lines = read_consolidated_lines(spark, folder, ticket_groups)
    return tax.vat_return_reconciliation(
        lines, stores, current_documents(changes), rules, ticket_groups
    )


def bag_levy_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the plastic bag levy by store and month."""
    return tax.build_bag_levy_report(read_consolidated_lines(spark, folder), rules)


def mandate_settlement(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the amounts collected for third parties by product and day, with a running balance."""
    return tax.compute_mandate_settlement(read_consolidated_lines(spark, folder), rules)


def product_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective periods of the VAT rates charged for each product."""
    return tax.build_product_rate_history(read_table(spark, folder, "pos_scans"))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by month, store and product family, with subtotals and a grand total."""
    return sales.sales_rollup(read_consolidated_lines(spark, folder))


def top_discounted_products(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Return the top products by total discount for each store and month."""
    products = read_table(spark, folder, "products")
    return sales.find_top_discounted_products(
        read_consolidated_lines(spark, folder), products, top
    )


def payment_means_summary(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise each store's monthly payments by the tax authority's payment means."""
    lookup_tables = read_tables(spark, folder, "tender_types", "authority_codes")
    return sales.summarise_payment_means(
        read_tenders(spark, folder), *lookup_tables, rules=rules
    )


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of ticket value, per store and chain-wide."""
    return sales.estimate_ticket_quantiles(read_consolidated_lines(spark, folder))


def customer_statements(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise monthly purchases and VAT for each identified customer."""
    scans = read_partitioned_scans(spark, folder)
    return customers.build_customer_statements(
        scans, read_tenders(spark, folder), rules
    )


def approx_customer_reach(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a sketch per store and month, and estimate distinct customers at each rollup level."""
    sketches = write_reach_sketches(
        read_tenders(spark, folder), open_output(spark, output), rules
    )
    return estimate_customer_reach(sketches)


def till_day_close(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise tickets, invoice numbers, sales and tenders by till and day."""
    return tills.till_day_close(
        read_partitioned_scans(spark, folder),
        read_tenders(spark, folder),
        read_fiscal_numbers(spark, folder),
        rules,
    )


def void_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report voids (items scanned but never invoiced) by till and day."""
    return tills.void_report(read_partitioned_scans(spark, folder))


def tender_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickets whose tender total does not match their line total."""
    lines = read_consolidated_lines(spark, folder)
    return tills.tender_reconciliation(lines, read_tenders(spark, folder))


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which stores upload scans, tenders or invoice numbers too late for the nightly run."""
    return tills.feed_lateness({feed: read_feed(spark, folder, feed) for feed in FEEDS})


def remote_tender_totals(
    spark: SparkSession,
    folder: str,
    url: str,
    table: str,
    date: str | None = None,
    store: str | None = None,
    connections: int = 8,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum a remote database's tenders by day and check them against the local stores table."""
    remote_table = RemoteTable(url, table, connections, settings or {})
    tenders = remote_table.read(spark, "tenders", date, store)
    return tills.tender_totals_by_store(tenders, read_table(spark, folder, "stores"))


def invoice_arithmetic_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find invoice totals that do not match the invoice's lines, taxes or allowances."""
    lines = read_sold_lines(spark, folder, rules)
    return audits.audit_invoice_arithmetic(lines, read_tenders(spark, folder), rules)


def scan_vat_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find scans where the till calculated VAT incorrectly."""
    return audits.audit_scan_vat(read_scans(spark, folder))


def reference_data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find in-use product, store and tender codes missing from or duplicated in reference data."""
    table_names = ("pos_scans", "tenders", "products", "stores", "tender_types")
    return audits.find_reference_data_gaps(*read_tables(spark, folder, *table_names))


def audit_ticket_sample(
    spark: SparkSession, folder: str, salt: str = "audit1"
) -> DataFrame:
    """Draw a weighted sample of tickets with invoice numbers, stratified by store and month."""
    return audits.sample_tickets_for_audit(read_fiscal_numbers(spark, folder), salt)


def fiscal_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the invoice number sequences."""
    return numbering.find_fiscal_number_gaps(
        read_table(spark, folder, "fiscal_numbers")
    )


def duplicate_invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickets with duplicate invoice numbers and identify which used each number first."""
    return numbering.find_duplicate_invoice_numbers(read_fiscal_numbers(spark, folder))


def number_conflict_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of tickets linked by shared invoice numbers."""
    return numbering.find_number_conflict_groups(read_fiscal_numbers(spark, folder))


def authorisation_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoice numbers issued outside their authorised range or period."""
    return numbering.find_authorisation_violations(read_fiscal_numbers(spark, folder))


def authorisation_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each numbering authorisation's usage and estimate when it will run out."""
    return numbering.compute_authorisation_usage(
        read_table(spark, folder, "fiscal_numbers")
    )

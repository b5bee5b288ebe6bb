"""Plans that return each invoice section as a flat table covering all tickets."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.operators import context, lines, tenders, totals
from tillbook.plans.common import (
    read_catalogue,
    read_consolidated_lines,
    read_scanned_lines,
    read_sold_lines,
)
from tillbook.sources.tables import (
    read_fiscal_numbers,
    read_scans,
    read_table,
    read_tenders,
)


def consolidate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each ticket's scans and voids into lines, net of VAT."""
    return read_consolidated_lines(spark, folder)


def detail_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's lines, enriched with product details, classified and numbered."""
    return lines.build_detail_lines(
        read_scans(spark, folder), read_catalogue(spark, folder), rules
    )


def invoice_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the amounts printed on each invoice line."""
    return lines.invoice_lines(detail_lines(spark, folder, rules))


def line_taxes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the tax entry for each invoice line."""
    return lines.line_taxes(detail_lines(spark, folder, rules), rules)


def line_discounts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the discount entry for each invoice line."""
    return lines.line_discounts(detail_lines(spark, folder, rules))


def tax_by_rate(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the taxable base and tax per ticket and VAT rate."""
    return totals.compute_tax_by_rate(read_sold_lines(spark, folder, rules))


def own_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's totals for the store's own goods."""
    return totals.compute_own_totals(read_sold_lines(spark, folder, rules))


def mandate_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's totals for goods sold for third parties, or zeros if it has none."""
    class_totals = totals.compute_class_totals(read_scanned_lines(spark, folder, rules))
    return totals.fill_mandate_totals(class_totals, read_tenders(spark, folder))


def ticket_headers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's customer, issue time, amount collected and tender discounts."""
    return tenders.build_ticket_headers(read_tenders(spark, folder), rules)


def payment_entries(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's numbered payment entries with their payment method names."""
    tender_types = read_table(spark, folder, "tender_types")
    return tenders.payment_entries(read_tenders(spark, folder), tender_types, rules)


def document_allowances(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket's largest expense discount and change adjustment relative to its gross amount."""
    sold_lines = read_sold_lines(spark, folder, rules)
    return totals.document_allowances(sold_lines, read_tenders(spark, folder), rules)


def monetary_totals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each invoice's legal monetary totals."""
    sold_lines = read_sold_lines(spark, folder, rules)
    return totals.compute_monetary_totals(
        sold_lines, read_tenders(spark, folder), rules
    )


def invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's invoice number and legal authorisation note."""
    return context.build_invoice_numbers(read_fiscal_numbers(spark, folder))


def invoice_attributes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticket header's store, customer, flags, instalments and period."""
    return context.build_invoice_attributes(
        ticket_headers(spark, folder, rules),
        read_sold_lines(spark, folder, rules),
        read_table(spark, folder, "stores"),
        rules,
    )

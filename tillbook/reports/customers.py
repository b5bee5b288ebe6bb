"""Reports on identified customers' purchases and electronic invoice eligibility.

Most tenders use the anonymous customer number, so it is filtered out before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import to_business_month
from tillbook.functions.keys import TICKET_KEY, document_ticket_key
from tillbook.functions.money import EXACT_TYPE, total
from tillbook.functions.records import is_true, alias_columns
from tillbook.operators.changes import current_documents
from tillbook.operators.invoices import invoice_register
from tillbook.operators.joins import union_tables
from tillbook.operators.lines import consolidate_lines
from tillbook.operators.lookups import filter_registered_customers, with_authority_code
from tillbook.operators.tenders import identified_tenders, payment_entries
from tillbook.operators.tickets import assemble_tickets
from tillbook.sources.scratch import staged
from tillbook.sources.tables import PointOfSale


def build_customer_statements(
    scans: DataFrame, tenders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate purchases and VAT by customer and month.

    A ticket with multiple customers is attributed to the minimum customer number.
    """
    by_ticket = identified_tenders(tenders, rules).groupBy(*TICKET_KEY)
    ticket_customers = staged(by_ticket.agg(F.min("customer").alias("customer")))
    lines = consolidate_lines(
        scans.join(ticket_customers, list(TICKET_KEY), "left_semi")
    )
    ticket_totals = lines.groupBy(*TICKET_KEY).agg(
        F.sum("neto").alias("base"), F.sum("iva").alias("vat")
    )
    return (
        ticket_customers.join(ticket_totals, list(TICKET_KEY), "left")
        .groupBy("customer", to_business_month(F.col("fecha")).alias("month"))
        .agg(
            F.count("*").alias("tickets"),
            F.count_distinct("almacen").alias("store_count"),
            total("base").alias("base"),
            total("vat").alias("vat"),
        )
    )


def build_eligible_customer_invoices(
    sales: PointOfSale,
    authority_codes: DataFrame,
    registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build invoices for registered customers, with payments mapped to tax authority codes.

    Only tickets with a registered customer are assembled.
    """
    registered_tenders = filter_registered_customers(
        identified_tenders(sales.tenders, rules), registry
    )
    registered_sales = sales.of_tickets(
        staged(registered_tenders.select(*TICKET_KEY).distinct())
    )
    invoices = invoice_register(assemble_tickets(registered_sales, rules), rules)
    identified_invoices = invoices.filter(
        ~F.col("customer").isin("", rules.final_consumer)
    )

    payments = payment_entries(
        registered_sales.tenders, sales.tender_types, rules
    ).withColumnRenamed("payment_code", "medio_pago")
    sorted_payments = F.sort_array(
        F.collect_list(F.struct("payment_no", "authority_code"))
    )
    # The collected list is bounded: a ticket has at most as many payments as there are tender types.
    payment_means = (
        with_authority_code(payments, sales.tender_types, authority_codes, rules)
        .groupBy(*TICKET_KEY)
        .agg(
            sorted_payments["authority_code"].alias("payment_means"),
            F.bool_and(F.col("authority_code").isNotNull()).alias("all_translated"),
        )
    )
    is_complete = F.col("invoice_id").isNotNull() & F.col("payable_amount").isNotNull()
    return (
        filter_registered_customers(identified_invoices, registry)
        .join(payment_means, list(TICKET_KEY), "left")
        .select(
            *TICKET_KEY,
            "invoice_id",
            "customer",
            "payable_amount",
            F.coalesce("payment_means", F.array()).alias("payment_means"),
            (is_complete & is_true(F.col("all_translated"))).alias("sendable"),
        )
    )


def uninvoiced_tickets(
    tenders: DataFrame,
    fiscal_numbers: DataFrame,
    changes: DataFrame,
    registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find registered customers' tickets that have no current XML invoice.

    Flags indicate whether each ticket has a fiscal number and whether it ever had a document.
    """
    ticket_customers = (
        filter_registered_customers(identified_tenders(tenders, rules), registry)
        .groupBy(*TICKET_KEY)
        .agg(F.min("customer").alias("customer"))
    )
    ticket_key_cols = alias_columns(document_ticket_key())
    flag_sources = {
        "has_number": fiscal_numbers.select(*TICKET_KEY),
        "had_document": changes.select(*ticket_key_cols),
        "has_document": current_documents(changes).select(*ticket_key_cols),
    }
    flagged_dfs = [
        df.withColumn(name, F.lit(True)) for name, df in flag_sources.items()
    ]
    tickets = (
        union_tables([tenders.select(*TICKET_KEY, "valor"), *flagged_dfs])
        .groupBy(*TICKET_KEY)
        .agg(
            total("valor", EXACT_TYPE).alias("amount"),
            *((F.count(name) > 0).alias(name) for name in flag_sources),
        )
    )
    return ticket_customers.join(
        tickets.filter(~F.col("has_document")), list(TICKET_KEY)
    ).drop("has_document")

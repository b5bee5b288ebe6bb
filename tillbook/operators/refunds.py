"""Match each refund to the original sale's invoice and build its credit note."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import format_iso_date
from tillbook.functions.keys import TICKET_KEY, ticket_key
from tillbook.functions.money import MONEY_TOTAL_TYPE, amount_text, zero_if_null, total
from tillbook.functions.records import alias_columns, to_struct
from tillbook.operators.invoices import invoice_summaries
from tillbook.operators.joins import join_lookup
from tillbook.operators.lines import LINE_KEY, consolidate_lines
from tillbook.operators.long_tickets import concat_slices, with_slices
from tillbook.operators.ordering import OrderedGroups
from tillbook.operators.tickets import assemble_tickets
from tillbook.sources.scratch import staged
from tillbook.sources.tables import PointOfSale

ISSUED = "issued"
# Link table columns holding the refund and sale ticket keys: date, store, till and transaction.
_REFUND_COLUMNS = ("fecha_pos", "almacen_pos", "terminal", "transaccion")
_SALE_COLUMNS = ("fecha_venta", "almacen_venta", "terminal_venta", "transaccion_venta")


def get_linked_sales(links: DataFrame) -> DataFrame:
    """Return each link's ``enlace_id`` and sale ticket key. Any key column may be null."""
    return links.select(
        "enlace_id", *alias_columns(ticket_key(*map(F.col, _SALE_COLUMNS)))
    )


def compute_refund_statuses(
    sales: PointOfSale, links: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the credit amounts and credit note status of each ticket with a negative net total.

    ``status`` is ``no_link``, ``no_original`` (the linked sale has no invoice number, has a later
    date or is itself a refund), ``no_number`` (the refund has no number) or ``issued``. Only the
    refunds and their linked sales are assembled.
    """
    refunds = staged(_compute_refund_totals(sales))
    linked = staged(refunds.join(_get_latest_links(links), list(TICKET_KEY), "left"))
    refund_and_sale_keys = (
        linked.select(*TICKET_KEY).union(linked.select("sale.*").dropna()).distinct()
    )
    tickets = assemble_tickets(sales.of_tickets(staged(refund_and_sale_keys)), rules)
    min_invoice_id = F.array_min(invoice_summaries(rules)["invoice_id"])
    invoice_ids = staged(tickets.select(*TICKET_KEY, min_invoice_id.alias("note_id")))
    original_invoices = invoice_ids.join(refunds, list(TICKET_KEY), "left_anti").select(
        F.struct(*TICKET_KEY).alias("sale"), F.col("note_id").alias("sale_number")
    )

    original_invoice_id = F.when(
        F.col("sale.fecha") <= F.col("fecha"), F.col("sale_number")
    )
    status = (
        F.when(F.isnull("sale"), "no_link")
        .when(original_invoice_id.isNull(), "no_original")
        .when(F.isnull("note_id"), "no_number")
        .otherwise(ISSUED)
    )
    return join_lookup(
        linked.join(invoice_ids, list(TICKET_KEY), "left"), original_invoices, ["sale"]
    ).select(
        *TICKET_KEY,
        status.alias("status"),
        "note_id",
        original_invoice_id.alias("original_invoice_id"),
        "line_count",
        "net",
        "vat",
        "reason",
        "sale",
    )


def compute_credit_note_balances(statuses: DataFrame, sales: PointOfSale) -> DataFrame:
    """Compute the original sale's remaining ``balance`` after each issued credit note.

    ``statuses`` is the output of ``compute_refund_statuses``. A sale's credit notes are applied in
    ticket key order. Amounts include VAT.
    """
    credited = (F.col("net") + F.col("vat")).try_cast(MONEY_TOTAL_TYPE)
    credit_notes = staged(
        statuses.filter(F.col("status") == ISSUED).withColumn("credited", credited)
    )
    sale_lines = consolidate_lines(
        sales.of_tickets(staged(credit_notes.select("sale.*").distinct())).scans
    )
    sale_totals = sale_lines.groupBy(F.struct(*TICKET_KEY).alias("sale")).agg(
        (total("neto") + total("iva")).try_cast(MONEY_TOTAL_TYPE).alias("sale_total")
    )
    ordered = OrderedGroups.of(credit_notes, ["sale"], TICKET_KEY).numbered("position")
    running_totals = ordered.running_sum("used", zero_if_null(F.col("credited"))).rows()
    sale_total = zero_if_null(F.col("sale_total"))
    return join_lookup(running_totals, sale_totals, ["sale"]).select(
        *TICKET_KEY,
        "note_id",
        "original_invoice_id",
        F.col("position").cast("int"),
        "credited",
        sale_total.alias("sale_total"),
        (sale_total - F.col("used")).try_cast(MONEY_TOTAL_TYPE).alias("balance"),
        (F.col("used") > sale_total).alias("over_credited"),
    )


def build_credit_note_documents(
    statuses: DataFrame, sales: PointOfSale, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the nested credit note for each issued refund. Credited amounts are positive."""
    issued = statuses.filter(F.col("status") == ISSUED)
    scans = sales.of_tickets(issued).scans
    line = F.struct(*LINE_KEY, "cantidad", "neto", "iva")
    lines = (
        with_slices(consolidate_lines(scans), scans)
        .groupBy(*TICKET_KEY, "slice")
        .agg(F.sort_array(F.collect_list(line)).alias("lines"))
        .groupBy(*TICKET_KEY)
        .agg(concat_slices("lines").alias("lines"))
    )
    fields = {
        "creditNoteId": F.col("note_id"),
        "originalInvoiceId": F.col("original_invoice_id"),
        "issueDate": format_iso_date(F.col("fecha")),
        "reason": F.col("reason"),
        "currencyCode": F.lit(rules.currency),
        "lineCountNumeric": F.col("line_count"),
        "lineExtensionAmountValue": amount_text(F.col("net")),
        "taxAmountValue": amount_text(F.col("vat")),
        "payableAmountValue": amount_text(F.col("net") + F.col("vat")),
        "lines": F.transform("lines", _build_credit_note_line),
    }
    return issued.join(lines, list(TICKET_KEY)).select(
        *TICKET_KEY, *alias_columns(fields)
    )


def _compute_refund_totals(sales: PointOfSale) -> DataFrame:
    """Compute the line count and the credited net and VAT amounts for each refund.

    A negative total requires at least one negative scan, so only those tickets are consolidated.
    """
    candidate_keys = staged(
        sales.scans.filter(F.col("neto") < 0).select(*TICKET_KEY).distinct()
    )
    return (
        consolidate_lines(sales.of_tickets(candidate_keys).scans)
        .groupBy(*TICKET_KEY)
        .agg(
            F.count("*").alias("line_count"),
            total(-F.col("neto")).alias("net"),
            total(-F.col("iva")).alias("vat"),
        )
        .filter(F.col("net") > 0)
    )


def _get_latest_links(links: DataFrame) -> DataFrame:
    """Return the ``sale`` and ``reason`` from each refund's latest link by ``enlace_id``."""
    sale_key = to_struct(ticket_key(*map(F.col, _SALE_COLUMNS)))
    refund_key = ticket_key(*map(F.col, _REFUND_COLUMNS))
    return (
        links.dropna(subset=list(_REFUND_COLUMNS))
        .select(
            *alias_columns(refund_key),
            "enlace_id",
            sale_key.alias("sale"),
            F.col("motivo").alias("reason"),
        )
        .groupBy(*TICKET_KEY)
        .agg(*(F.max_by(name, "enlace_id").alias(name) for name in ("sale", "reason")))
    )


def _build_credit_note_line(line: Column, index: Column) -> Column:
    return to_struct(
        {
            "lineId": (index + 1).cast("string"),
            "idStandardItemIdentificationValue": line["codigo"],
            "creditedQuantityValue": amount_text(-line["cantidad"]),
            "lineExtensionAmountValue": amount_text(-line["neto"]),
            "taxAmountValue": amount_text(-line["iva"]),
            "taxPercent": amount_text(line["porcentaje"]),
        }
    )

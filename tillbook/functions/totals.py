"""Aggregation of line items into a ticket's totals, allowances and tax summary."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.lines import MANDATE_GOODS, VAT_SCHEME
from tillbook.functions.money import exact, money, percentage
from tillbook.functions.records import Fields, Record, to_struct
from tillbook.functions.styles import AmountStyle

# Sums a per-record expression over the rows of a group or the elements of an array.
SumAggregator = Callable[[Callable[[Record], Column]], Column]

GOODS_AMOUNTS = ("gross", "discount", "subtotal", "vat", "payable", "base", "taxable")

# The tax authority's (code, reason) pairs for the two invoice-level allowances.
EXPENSE_REASON = ("02", "DESCUENTOS AL GASTO")
CHANGE_REASON = ("01", "BONO POR CAMBIO")


def sum_of_rows(addend: Callable[[Record], Column]) -> Column:
    """Sum ``addend`` over a group's rows. This is the ``SumAggregator`` to use in ``agg``."""
    return F.sum(addend(F.col))


def _base_amount(line: Record) -> Column:
    """Return the net amount, or zero for a mandate line that is a bag levy or has no code."""
    is_non_product = line("is_bag") | line("codigo").isNull()
    return F.when((line("kind") == MANDATE_GOODS) & is_non_product, 0).otherwise(
        line("neto")
    )


def _taxable_amount(line: Record) -> Column:
    """Return the line's taxable amount. VAT exclusion applies to own goods only."""
    return F.when((line("kind") != MANDATE_GOODS) & line("vat_excluded"), 0).otherwise(
        _base_amount(line)
    )


# Per-line expressions to sum by goods class and by VAT rate, respectively.
GOODS_ADDENDS = {
    "gross": lambda line: line("gross"),
    "discount": lambda line: line("discount"),
    "vat": lambda line: line("iva"),
    "base": _base_amount,
    "taxable": _taxable_amount,
}
RATE_ADDENDS = {
    "taxable_amount": lambda line: F.when(line("is_bag"), 0).otherwise(line("neto")),
    "tax_amount": lambda line: F.when(line("is_bag"), line("neto")).otherwise(
        line("iva")
    ),
}


def goods_sums(aggregator: SumAggregator) -> Fields:
    """Sum each of the ``GOODS_ADDENDS`` over the lines of one goods class."""
    return {name: money(aggregator(addend)) for name, addend in GOODS_ADDENDS.items()}


def goods_totals(sums: Record) -> Fields:
    """Return the ``GOODS_AMOUNTS``: the ``goods_sums`` plus the subtotal and payable amount."""
    subtotal = sums("gross") - sums("discount")
    derived = {"subtotal": money(subtotal), "payable": money(subtotal + sums("vat"))}
    return {
        name: derived[name] if name in derived else sums(name) for name in GOODS_AMOUNTS
    }


def goods_totals_or_zeros(totals: Column) -> Column:
    """Replace a null ``goods_totals`` struct with a struct of zeros."""
    zero = money(F.lit(0))
    return F.coalesce(totals, to_struct(dict.fromkeys(GOODS_AMOUNTS, zero)))


def rate_totals(aggregator: SumAggregator) -> Fields:
    """Sum the taxable amount and tax for one VAT rate. The price of a bag counts as tax."""
    return {name: money(aggregator(addend)) for name, addend in RATE_ADDENDS.items()}


def format_tax_summary_entry(rate: Record, style: AmountStyle) -> Fields:
    """Format a tax summary entry. It is labelled VAT even when it contains the bag levy."""
    return {
        "taxable_amount": style.amount(rate("taxable_amount")),
        "tax_amount": style.amount(rate("tax_amount")),
        "tax_percent": style.amount(rate("porcentaje")),
        "tax_scheme_id": F.lit(VAT_SCHEME[0]),
        "tax_scheme_name": F.lit(VAT_SCHEME[1]),
        "unit_code": F.lit(""),
        "unit_count": style.no_amount(),
        "unit_currency": F.lit(""),
        "per_unit_amount": style.no_amount(),
    }


def allowance_base(first_own: Record, mandate: Record) -> Column:
    """Return the allowance base: the gross of the lowest own-goods class plus mandate goods."""
    return money(first_own("gross") + mandate("gross"))


def _build_allowance(
    kind: str,
    allowance_id: Column,
    reason: tuple[str, str],
    tender: Column,
    base: Column,
) -> Column:
    is_granted = tender > 0
    return to_struct(
        {
            "kind": F.lit(kind),
            "allowance_id": allowance_id,
            "reason_code": F.lit(reason[0]),
            "reason": F.lit(reason[1]),
            "amount": money(F.when(is_granted, tender).otherwise(0)),
            "base": base,
            "percent": F.when(
                is_granted, percentage(exact(tender), base, places=0)
            ).otherwise(0),
        }
    )


def allowance_pair(expense: Column, change: Column, base: Column) -> Column:
    """Build an invoice's two allowances from the largest expense and change tenders."""
    change_id = F.when(change > 0, "02").otherwise("2")
    return F.array(
        _build_allowance("expense", F.lit("1"), EXPENSE_REASON, expense, base),
        _build_allowance("change", change_id, CHANGE_REASON, change, base),
    )


def allowance_total(allowances: Column) -> Column:
    """Sum the amounts of an ``allowance_pair``, returning null if the ticket has none."""
    return money(F.get(allowances, 0)["amount"] + F.get(allowances, 1)["amount"])


def legal_totals(header: Record, own: Record, mandate: Record) -> Fields:
    """Compute the totals validated by the tax authority. They are null without own goods."""
    tax_inclusive = own("payable") + mandate("payable")
    deductions = header("expense_discount") + header("change_adjustment")
    return {
        "tax_amount": money(own("vat") + mandate("vat")),
        "line_extension": money(own("base") + mandate("base")),
        "tax_exclusive": money(own("taxable") + mandate("taxable")),
        "tax_inclusive": money(tax_inclusive),
        "payable_amount": money(tax_inclusive - deductions),
    }

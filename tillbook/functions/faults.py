"""Data quality checks for tickets that produce no invoice, a partial one or multiple invoices."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import Rules
from tillbook.functions.headers import is_payment
from tillbook.functions.keys import exceeds_till_width
from tillbook.functions.lines import goods_class
from tillbook.functions.records import Fields, Record, matching_labels
from tillbook.functions.text import has_non_digit, last_chars
from tillbook.functions.totals import SumAggregator

# An aggregator that checks whether any record in a group satisfies a predicate.
Tester = Callable[[Callable[[Record], Column]], Column]

# A ticket with one of these reasons is not invoiced at all.
REJECTION_REASONS = ("zero_gross", "bad_code", "wide_terminal")

# Amounts at or beyond these thresholds exceed the ten characters that invoice layouts allow.
WIDE_POSITIVE = 10_000_000
WIDE_NEGATIVE = -1_000_000
# Combining two sums of this size, such as VAT and discount, can overflow the total's type.
HALF_MAX_TOTAL = 5 * 10**15

TENDER_METRICS = ("allowance_tender", "bad_tender", "wide_tender_till")
_ADDITIVE_METRICS = ("printed_gross", "printed_bound", "header_count", "number_count")


def any_row(condition: Callable[[Record], Column]) -> Column:
    """Check whether any row meets the condition. This is the ``Tester`` for use in ``agg``."""
    return F.bool_or(condition(F.col))


def _is_out_of_range(amount: Column) -> Column:
    return (amount >= WIDE_POSITIVE) | (amount <= WIDE_NEGATIVE)


def _printed_gross(line: Record) -> Column:
    return F.when(line("kind").isNotNull(), line("gross"))


def _printed_amount_bound(line: Record) -> Column:
    """Return an upper bound on a line's absolute contribution to any sum other than gross."""
    max_abs_amount = F.greatest(
        *(F.abs(line(name)) for name in ("discount", "iva", "neto"))
    )
    return F.when(line("kind").isNotNull(), max_abs_amount)


def _has_overflowed_amount(line: Record) -> Column:
    """Check the overflow flag. Overflowed amounts are null, so range checks would miss them."""
    return line("kind").isNotNull() & line("overflowed")


def _has_bad_indicator(line: Record) -> Column:
    return has_non_digit(goods_class(line)) | has_non_digit(
        last_chars(line("indicat3"), 1)
    )


def line_metrics(any_of: Tester, sum_of: SumAggregator) -> Fields:
    """Return the aggregates over a ticket's lines used by ``failure_reasons``."""
    return {
        "unclassified_line": any_of(lambda line: line("kind").isNull()),
        "wide_line": any_of(
            lambda line: _is_out_of_range(_printed_gross(line))
            | _has_overflowed_amount(line)
        ),
        "free_line": any_of(lambda line: _printed_gross(line) == 0),
        "bad_indicator": any_of(_has_bad_indicator),
        "printed_gross": sum_of(_printed_gross),
        "printed_bound": sum_of(_printed_amount_bound),
    }


def tender_metrics(rules: Rules) -> Fields:
    """Return the aggregates over a ticket's tenders used by ``failure_reasons``."""
    conditions = (
        ~is_payment(F.col, rules),
        has_non_digit(F.col("medio_pago")),
        exceeds_till_width(F.col("terminal_pos")),
    )
    return dict(zip(TENDER_METRICS, map(F.bool_or, conditions)))


def header_metrics(header: Column) -> Fields:
    """Return the aggregates over a ticket's header structs used by ``failure_reasons``."""
    return {
        "header_count": F.count(header),
        "bad_instalments": F.bool_or(has_non_digit(header["cuotas"])),
    }


def fiscal_number_metrics(fiscal_row: Column) -> Fields:
    """Return the aggregates over a ticket's fiscal number structs used by ``failure_reasons``."""
    return {
        "number_count": F.count(fiscal_row),
        "wide_fiscal_till": F.bool_or(exceeds_till_width(fiscal_row["nro_terminal"])),
    }


def merge_partial_metrics(names: Iterable[str]) -> Fields:
    """Return aggregates that merge the named partial metrics into ticket-level metrics."""
    return {
        name: F.sum(name) if name in _ADDITIVE_METRICS else F.bool_or(name)
        for name in names
    }


def failure_reasons(metrics: Record) -> Column:
    """Return the failure reasons that apply to a ticket."""
    header_count = metrics("header_count")
    number_count = metrics("number_count")
    store_count = F.size(metrics("profiles"))
    own_class_count = F.size(metrics("own"))
    is_complete = F.least(header_count, number_count, store_count) > 0
    has_fanout = (
        F.greatest(header_count, number_count, store_count, own_class_count) > 1
    )
    has_zero_allowance_base = (metrics("allowance_base") == 0) & metrics(
        "allowance_tender"
    )
    may_overflow = metrics("printed_bound") >= HALF_MAX_TOTAL
    return matching_labels(
        {
            "no_tenders": header_count == 0,
            "no_fiscal": number_count == 0,
            "no_store": store_count == 0,
            "no_own_lines": own_class_count == 0,
            "unclassified_line": metrics("unclassified_line"),
            "multiple_invoices": is_complete & has_fanout,
            "wide_amount": metrics("wide_line")
            | _is_out_of_range(metrics("printed_gross"))
            | may_overflow,
            "zero_gross": metrics("free_line") | has_zero_allowance_base,
            "bad_code": metrics("bad_indicator")
            | metrics("bad_tender")
            | metrics("bad_instalments"),
            "wide_terminal": metrics("wide_tender_till") | metrics("wide_fiscal_till"),
        }
    )


def withholds(reason: Column) -> Column:
    """Check whether a failure reason prevents the ticket from being invoiced."""
    return reason.isin(*REJECTION_REASONS)

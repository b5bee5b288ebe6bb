"""Exact decimal arithmetic. All rounding is half away from zero.

Overflow and division by zero return null, so that one bad row cannot fail a job. The ticket is
then reported as ``wide_amount`` or ``zero_gross``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Types for per-ticket amounts and aggregate totals, at cent scale and at the POS source scale.
MONEY_TYPE = "decimal(18,2)"
EXACT_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
EXACT_TOTAL_TYPE = "decimal(28,4)"
_MAX_PRECISION_MONEY_TYPE = "decimal(38,2)"

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,4})?\z"


def money(amount: Column) -> Column:
    """Round to cents."""
    return amount.try_cast(MONEY_TYPE)


def exact(amount: Column) -> Column:
    """Cast an amount to the decimal type of the POS source data."""
    return amount.try_cast(EXACT_TYPE)


def round_to_whole(amount: Column) -> Column:
    """Round to whole pesos, or to a whole percent."""
    return F.round(amount, 0)


def zero_if_null(amount: Column) -> Column:
    """Replace null with zero."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Sum the amounts in a group, returning zero if there are none."""
    return zero_if_null(F.sum(amount)).try_cast(data_type)


def amount_text(amount: Column) -> Column:
    """Format an amount with two decimals and no grouping or padding, e.g. ``-1234.50``."""
    return amount.try_cast(_MAX_PRECISION_MONEY_TYPE).cast("string")


def parse_amount(text: Column) -> Column:
    """Parse a decimal string and round it to cents, returning null for invalid input."""
    return F.when(F.trim(text).rlike(_DECIMAL_PATTERN), money(text))


def _short_circuit_quotient(
    dividend: Column, divisor: Column, quotient: Column
) -> Column:
    """Round ``quotient`` to cents, skipping the costly division for the many zero discounts."""
    return F.when((dividend == 0) & (divisor != 0), 0).otherwise(money(quotient))


def without_vat(amount: Column, rate: Column) -> Column:
    """Return the net portion of a VAT-inclusive amount."""
    return _short_circuit_quotient(
        amount, rate + 100, F.try_divide(amount * 100, rate + 100)
    )


def vat_within(amount: Column, rate: Column) -> Column:
    """Return the VAT portion of a VAT-inclusive amount."""
    return money(F.try_divide(amount * rate, rate + 100))


def percentage(part: Column, base: Column, places: int) -> Column:
    """Return ``part`` as a percentage of ``base``.

    Dividing first keeps the operand precision low, so Spark retains enough scale to avoid
    double rounding.
    """
    return _short_circuit_quotient(
        part, base, F.round(F.try_divide(part, base), places + 2) * 100
    )


def ratio(part: Column, base: Column) -> Column:
    """Return ``part`` as a floating-point fraction of ``base``."""
    return F.try_divide(part.cast("double"), base.cast("double"))

"""String and decimal output formats for invoice amounts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import amount_text, money


@dataclass(frozen=True)
class AmountStyle:
    """An amount formatter and the placeholder to use when an amount does not apply."""

    amount: Callable[[Column], Column]
    blank: str | None

    def no_amount(self) -> Column:
        """Return the ``blank`` placeholder as this style's amount type."""
        return F.coalesce(self.amount(F.lit(None)), F.lit(self.blank))


# String amounts, as expected by the invoice service.
TEXT_STYLE = AmountStyle(amount_text, blank="")
# Decimal amounts, for analytics.
DECIMAL_STYLE = AmountStyle(money, blank=None)

"""Line item classification and invoice line amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import Rules
from tillbook.functions.money import percentage, round_to_whole
from tillbook.functions.records import Fields, Record, is_true
from tillbook.functions.styles import AmountStyle

OWN_GOODS = "own"
MANDATE_GOODS = "mandate"

# In indicat3, the first character flags goods sold for a third party; the last flags VAT exclusion.
MANDATE_CLASS = "4"
VAT_EXCLUDED_FLAG = "9"

# The tax authority's schemes, as (id, name), and its wording for a line discount.
VAT_SCHEME = ("01", "IVA")
BAG_LEVY_SCHEME = ("22", "INC Bolsas")
BAG_UNIT_CODE = "94"
LINE_DISCOUNT_REASON = ("9999DCTO01", "Descuento producto")


def goods_class(line: Record) -> Column:
    """Return the first character of the line's indicator, or null if the indicator is null."""
    return line("indicat3").substr(1, 1)


def classify_line(line: Record, rules: Rules) -> Fields:
    """Classify a line as own or mandate (null if no indicator) and flag VAT exclusion and bags."""
    is_mandate = goods_class(line) == MANDATE_CLASS
    return {
        "kind": F.when(is_mandate, MANDATE_GOODS).when(~is_mandate, OWN_GOODS),
        "vat_excluded": is_true(line("indicat3").endswith(VAT_EXCLUDED_FLAG)),
        "is_bag": line("codigo").eqNullSafe(rules.bag_code),
    }


def _select_amount_by_kind(
    line: Record, *, own: Column, mandate: Column, levy: Column | int
) -> Column:
    """Select an amount by line kind. ``levy`` applies only to bags recorded as mandate goods."""
    return (
        F.when(line("kind") == OWN_GOODS, own)
        .when(line("is_bag"), levy)
        .otherwise(mandate)
    )


def charged_amounts(line: Record) -> Fields:
    """Return a line's goods and tax amounts. The full price of the bag levy counts as tax."""
    net = line("neto")
    vat = line("iva")
    gross = line("gross")
    return {
        "line_amount": _select_amount_by_kind(line, own=net, mandate=net, levy=0),
        "price_amount": _select_amount_by_kind(line, own=gross, mandate=gross, levy=0),
        "taxable_amount": _select_amount_by_kind(
            line, own=net, mandate=round_to_whole(net), levy=0
        ),
        "tax_amount": _select_amount_by_kind(
            line, own=vat, mandate=round_to_whole(vat), levy=net
        ),
    }


def format_invoice_line(line: Record, style: AmountStyle) -> Fields:
    """Format the body of an invoice line. Mandate goods have separate subtotals, in whole pesos."""
    is_own = line("kind") == OWN_GOODS
    amounts = charged_amounts(line)
    subtotal = line("precio") - line("descuento") - line("iva")
    with_tax = line("neto") + line("iva")
    zero = style.amount(F.lit(0))
    return {
        "scheme_id": F.when(is_own, "0").otherwise("1"),
        "codigo": line("codigo"),
        "description": line("description"),
        "quantity": style.amount(line("cantidad")),
        "line_amount": style.amount(amounts["line_amount"]),
        "tax_amount": style.amount(amounts["tax_amount"]),
        "price_amount": style.amount(amounts["price_amount"]),
        "subtotal": F.when(is_own, style.amount(subtotal)).otherwise(zero),
        "subtotal_with_tax": F.when(is_own, style.amount(with_tax)).otherwise(zero),
        "mandate_subtotal": F.when(is_own, zero).otherwise(
            style.amount(round_to_whole(subtotal))
        ),
        "mandate_subtotal_with_tax": F.when(is_own, zero).otherwise(
            style.amount(round_to_whole(with_tax))
        ),
        "alternative_price": F.when(
            line("is_bag"), F.when(is_own, zero).otherwise(style.amount(line("neto")))
        ),
    }


def format_line_tax(line: Record, style: AmountStyle, rules: Rules) -> Fields:
    """Format a line's tax entry: percentage-based VAT or the per-unit bag levy."""
    is_bag = line("is_bag")
    amounts = charged_amounts(line)
    return {
        "taxable_amount": style.amount(amounts["taxable_amount"]),
        "tax_amount": style.amount(amounts["tax_amount"]),
        "tax_percent": style.amount(round_to_whole(line("porcentaje"))),
        "tax_scheme_id": F.when(is_bag, BAG_LEVY_SCHEME[0]).otherwise(VAT_SCHEME[0]),
        "tax_scheme_name": F.when(is_bag, BAG_LEVY_SCHEME[1]).otherwise(VAT_SCHEME[1]),
        "unit_code": F.when(is_bag, BAG_UNIT_CODE).otherwise(""),
        "unit_count": F.when(is_bag, style.amount(line("cantidad"))).otherwise(
            style.blank
        ),
        "unit_currency": F.when(is_bag, rules.currency).otherwise(""),
        "per_unit_amount": F.when(is_bag, style.amount(line("precio"))).otherwise(
            style.blank
        ),
    }


def format_line_discount(line: Record, style: AmountStyle) -> Fields:
    """Format a line's discount entry, excluding VAT. It is emitted even for a zero discount."""
    return {
        "amount": style.amount(line("discount")),
        "base_amount": style.amount(line("gross")),
        "percent": style.amount(percentage(line("discount"), line("gross"), places=2)),
        "charge_indicator": F.lit("false"),
        "reason_code": F.lit(LINE_DISCOUNT_REASON[0]),
        "reason": F.lit(LINE_DISCOUNT_REASON[1]),
    }

"""Invoice header expressions for the customer, issue time and store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import Rules
from tillbook.functions.dates import format_iso_date
from tillbook.functions.keys import store_number
from tillbook.functions.money import money, round_to_whole
from tillbook.functions.records import Fields, Record, is_true
from tillbook.functions.text import has_non_digit, last_chars, strip_leading_zeros

# Grouping key: a ticket's tenders produce one header per distinct combination of these columns.
HEADER_KEY = ("fecha_hora", "customer", "issue_time")

# The tax authority's codes for document type, sale type and environment.
SALES_INVOICE = "01"
STANDARD_SALE, MANDATE_SALE = "10", "11"
LIVE_PROFILE, TEST_PROFILE = "1", "2"
# An invoice's period is its business day.
PERIOD_START, PERIOD_END = "00:01:00", "23:59:59"


def customer_number(tender: Record) -> Column:
    """Strip leading zeros from the customer number to match the registry format."""
    return strip_leading_zeros(tender("numero_cliente"))


def is_identified_customer(customer: Column, rules: Rules) -> Column:
    """Check that a customer number is neither empty nor the anonymous placeholder."""
    return ~customer.isin("", rules.anonymous_customer)


def issue_time(tender: Record, rules: Rules) -> Column:
    """Format the POS ``HHmm`` time with a UTC offset, without validating or converting it."""
    pos_time = tender("hora_pos")
    return F.concat(
        pos_time.substr(1, 2),
        F.lit(":"),
        pos_time.substr(3, 2),
        F.lit(f":00{rules.utc_offset}"),
    )


def transaction_id(ticket: Record) -> Column:
    """Concatenate the ticket key into one string: ``yyMMdd``, till, transaction and store."""
    short_date = last_chars(ticket("fecha"), 6)
    return F.concat(short_date, ticket("terminal"), ticket("trx"), ticket("almacen"))


def is_expense(tender: Record, rules: Rules) -> Column:
    """Check whether the tender is a discount that the chain books as an expense."""
    return tender("medio_pago").isin(*rules.expense_tenders)


def is_change(tender: Record, rules: Rules) -> Column:
    """Check whether the tender is a change adjustment."""
    return tender("medio_pago").isin(*rules.change_tenders)


def is_payment(tender: Record, rules: Rules) -> Column:
    """Check whether the tender is a payment. Unknown and null codes count as payments."""
    return ~is_true(tender("medio_pago").isin(*rules.allowance_tenders))


def header_amounts(rules: Rules) -> Fields:
    """Aggregate the tender total, expense discounts and change adjustments, in whole pesos."""
    amount = F.col("valor")
    addends = {
        "total": amount,
        "expense_discount": F.when(is_expense(F.col, rules), amount).otherwise(0),
        "change_adjustment": F.when(is_change(F.col, rules), amount).otherwise(0),
    }
    return {
        name: money(round_to_whole(F.sum(addend))) for name, addend in addends.items()
    }


def invoiced_customer(header: Record, rules: Rules) -> Column:
    """Return the customer ID to invoice, mapping anonymous customers to the final consumer ID."""
    customer = header("customer")
    return F.when(customer == rules.anonymous_customer, rules.final_consumer).otherwise(
        customer
    )


def instalments(cuotas: Column) -> Column:
    """Return the instalment count without padding: 0 if blank, null if it has non-digits."""
    digits = strip_leading_zeros(F.trim(cuotas))
    return F.when(~has_non_digit(cuotas), F.when(digits == "", "0").otherwise(digits))


def profile_id(store: Record, rules: Rules) -> Column:
    """Return the store's invoicing environment code: test or production."""
    return F.when(store("prefijo") == rules.test_store_prefix, TEST_PROFILE).otherwise(
        LIVE_PROFILE
    )


def invoice_header_fields(
    ticket: Record, header: Record, mandate: Record, profile: Column, rules: Rules
) -> Fields:
    """Return the descriptive fields of the invoice header."""
    return {
        "store_id": store_number(ticket("almacen")),
        "customer": invoiced_customer(header, rules),
        "issue_date": format_iso_date(ticket("fecha")),
        "issue_time": header("issue_time"),
        "customization_id": F.when(mandate("gross") > 0, MANDATE_SALE).otherwise(
            STANDARD_SALE
        ),
        "profile_id": profile,
        "type_code": F.lit(SALES_INVOICE),
        "instalments": instalments(header("cuotas")),
        "start_time": F.lit(PERIOD_START + rules.utc_offset),
        "end_time": F.lit(PERIOD_END + rules.utc_offset),
    }

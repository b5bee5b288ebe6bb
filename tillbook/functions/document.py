"""The layout of the invoice document.

The keys, their order and their spelling (``Alertnative``, ``Amout``, ``allowane``) must match what
the invoice service expects.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import Rules
from tillbook.functions.dates import format_iso_date
from tillbook.functions.fiscal import format_fiscal_number
from tillbook.functions.headers import invoice_header_fields
from tillbook.functions.json_text import (
    Unquoted,
    Value,
    as_json,
    complete_json_object,
    escaped,
    json_array,
    json_object,
)
from tillbook.functions.lines import (
    OWN_GOODS,
    format_line_discount,
    format_invoice_line,
    format_line_tax,
)
from tillbook.functions.records import Fields, Record, alias_columns, to_struct
from tillbook.functions.styles import TEXT_STYLE, AmountStyle
from tillbook.functions.totals import (
    allowance_total,
    legal_totals,
    format_tax_summary_entry,
)

# The tax authority's code for a unit of measure that the parties agree on.
MUTUALLY_DEFINED_UNIT_CODE = "ZZ"
# Prefix of the keys that appear only on bag lines.
_BAG_KEYS = "priceAmountAlertnativeCondition"


@cache
def invoice_documents(style: AmountStyle, rules: Rules) -> Column:
    """Build the array of complete invoices for a row of ``assemble_tickets``."""
    layout = DocumentLayout(style, rules)
    return F.transform("invoices", lambda invoice: to_struct(layout.invoice(invoice)))


@cache
def invoices_json(rules: Rules) -> Column:
    """Serialize ``invoice_documents`` to JSON, with amounts as strings.

    Most tickets have one invoice. Serializing it outside a lambda lets Spark use code generation.
    """
    single_json = json_object(
        _JsonLayout(TEXT_STYLE, rules).invoice(F.get("invoices", 0))
    )
    fallback_json = as_json(invoice_documents(TEXT_STYLE, rules))
    return F.when(F.size("invoices") == 1, json_array(single_json)).otherwise(
        fallback_json
    )


@cache
def invoice_columns(style: AmountStyle, rules: Rules) -> tuple[Column, ...]:
    """Return one column per document key, for an assembled row with a single ``invoice``."""
    return tuple(alias_columns(DocumentLayout(style, rules).invoice(F.col("invoice"))))


def _is_standard_line(line: Record) -> Column:
    return (line("kind") == OWN_GOODS) & ~line("is_bag")


def _as_standard_line(line: Record) -> Record:
    overrides = {"kind": F.lit(OWN_GOODS), "is_bag": F.lit(False)}
    return lambda name: overrides[name] if name in overrides else line(name)


@dataclass(frozen=True)
class DocumentLayout:
    """Builds the sections of an invoice document using the given amount style."""

    style: AmountStyle
    rules: Rules

    def invoice(self, invoice: Column) -> dict[str, Value]:
        """Build a complete invoice: 50 scalar fields and four arrays."""
        amount, text = self.style.amount, self._text
        zero = amount(F.lit(0))
        currency = self._constant(self.rules.currency)
        header = invoice["header"]
        own = invoice["own"]
        mandate = F.col("mandate")
        header_fields = invoice_header_fields(
            F.col, header.getField, mandate.getField, invoice["profile_id"], self.rules
        )
        fiscal_fields = format_fiscal_number(invoice["number"].getField)
        totals = legal_totals(header.getField, own.getField, mandate.getField)
        allowance_amount = amount(allowance_total(F.col("allowances")))
        return {
            "idTienda": text(header_fields["store_id"]),
            "idCaja": text(F.col("terminal")),
            "idTransaccion": text(F.col("trx")),
            "documentoCliente": text(header_fields["customer"]),
            "customizationID": header_fields["customization_id"],
            "profileExecutionID": header_fields["profile_id"],
            "invoiceId": text(fiscal_fields["invoice_id"]),
            "issueDate": text(header_fields["issue_date"]),
            "issueTime": text(header_fields["issue_time"]),
            "invoiceTypeCode": header_fields["type_code"],
            "lineCountNumeric": self._number(F.col("line_count")),
            "resolucionNotes": text(fiscal_fields["resolution_notes"]),
            "plazo": header_fields["instalments"],
            "subtotal": self.style.no_amount(),
            "subtotal_con_impto": self.style.no_amount(),
            "valortotal_total_bruto": amount(own["gross"]),
            "valortotal_descuentos": amount(own["discount"]),
            "valortotal_subtotal": amount(own["subtotal"]),
            "valortotal_iva": amount(own["vat"]),
            "valortotal_total_a_pagar": amount(own["payable"]),
            "mndt_subtotal": amount(mandate["subtotal"]),
            "mndt_subtotal_con_impto": zero,
            "mndt_valortotal_total_bruto": amount(mandate["gross"]),
            "mndt_valortotal_descuentos": amount(mandate["discount"]),
            "mndt_valortotal_subtotal": amount(mandate["subtotal"]),
            "mndt_valortotal_iva": amount(mandate["vat"]),
            "mndt_valortotal_total_a_pagar": amount(mandate["payable"]),
            "otros_descuentos": allowance_amount,
            "startDate": text(header_fields["issue_date"]),
            "startTime": text(header_fields["start_time"]),
            "endDate": text(header_fields["issue_date"]),
            "endTime": text(header_fields["end_time"]),
            "corporateRegistrationSchemeId": text(fiscal_fields["scheme_id"]),
            "taxAmountCurrencyCode": currency,
            "taxAmountValue": amount(totals["tax_amount"]),
            "roundingAmountValue": zero,
            "lineExtensionAmountValue": amount(totals["line_extension"]),
            "taxExclusiveAmountValue": amount(totals["tax_exclusive"]),
            "taxInclusiveAmountValue": amount(totals["tax_inclusive"]),
            "payableAmountValue": amount(totals["payable_amount"]),
            "roundingAmountCurrencyCode": currency,
            "lineExtensionAmountCurrencyCode": currency,
            "taxExclusiveAmountCurrencyCode": currency,
            "taxInclusiveAmountCurrencyCode": currency,
            "payableAmountCurrencyCode": currency,
            "invoiceCurrencyCode": currency,
            "lines": self._list("lines", lambda line: self.line(line.getField)),
            "payments": self._list(
                "payments", lambda item, index: self._payment(item, index)
            ),
            "totalTaxes": self._list("taxes", lambda rate: self.rate(rate)),
            "allowanceCharge": self._list(
                "allowances", lambda item: self.allowance(item)
            ),
            "payableRoundingAmountCurrencyCode": currency,
            "payableRoundingAmountValue": zero,
            "allowanceTotalAmountCurrencyCode": currency,
            "allowanceTotalAmountValue": allowance_amount,
        }

    def line(self, line: Record) -> Column:
        """Build an invoice line with one tax entry and one discount entry.

        Most lines are standard (own goods other than bags). Checking this once lets Spark
        constant-fold the conditionals in all forty fields for those lines.
        """
        standard_line = self.any_line(_as_standard_line(line))
        return F.when(_is_standard_line(line), standard_line).otherwise(
            self.any_line(line)
        )

    def any_line(self, line: Record) -> Column:
        """Build an invoice line of any kind, evaluating conditionals per field."""
        currency = self._constant(self.rules.currency)
        body = format_invoice_line(line, self.style)
        return self._record(
            {
                "lineSchemeId": body["scheme_id"],
                "lineId": line("line_id"),
                "invoicedQuantityValue": body["quantity"],
                "lineExtensionAmountInvoiceLineCurrencyCode": currency,
                "lineExtensionAmountInvoiceLineValue": body["line_amount"],
                "taxAmountTaxTotalInvoiceLineCurrencyCode": currency,
                "taxAmountTaxTotalInvoiceLineValue": body["tax_amount"],
                "roundingAmountTaxTotalInvoiceLineCurrencyCode": currency,
                "roundingAmountTaxTotalInvoiceLineValue": self.style.amount(F.lit(0)),
                "idStandardItemIdentificationValue": self._text(body["codigo"]),
                "lineItemDescription": self._text(body["description"]),
                "priceAmountCurrencyCode": currency,
                "priceAmountValue": body["price_amount"],
                "unitCode": self._constant(MUTUALLY_DEFINED_UNIT_CODE),
                "baseQuantityValue": body["quantity"],
                "subtotal": body["subtotal"],
                "subtotalConImpuesto": body["subtotal_with_tax"],
                "mndtSubtotal": body["mandate_subtotal"],
                "mndtSubtotalConImpuesto": body["mandate_subtotal_with_tax"],
                "priceAmountAlertnativeConditionPriceCurrencyCode": F.when(
                    line("is_bag"), currency
                ),
                "priceAmountAlertnativeConditionPriceValue": body["alternative_price"],
                "taxes": self._list_of_one(
                    self._tax(format_line_tax(line, self.style, self.rules))
                ),
                "allowanceCharges": self._list_of_one(self._line_discount(line)),
            }
        )

    def rate(self, rate: Column) -> Column:
        """Build a tax summary entry."""
        return self._tax(format_tax_summary_entry(rate.getField, self.style))

    def allowance(self, allowance: Column) -> Column:
        """Build an invoice-level allowance. Its amounts are numeric regardless of style."""
        currency = self._constant(self.rules.currency)
        return self._record(
            {
                "amountValue": self._number(allowance["amount"]),
                "baseAmountValue": self._number(allowance["base"]),
                "idAllowanceCharge": allowance["allowance_id"],
                "chargeIndicator": self._constant("false"),
                "allowaneChargeReasonCode": allowance["reason_code"],
                "allowaneChargeReason": allowance["reason"],
                "multiplierFactorNumeric": self._number(allowance["percent"]),
                "amountAllowanceChargeCurrencyCode": currency,
                "baseAmountAllowanceChargeCurrencyCode": currency,
            }
        )

    def _tax(self, tax: Fields) -> Column:
        currency = self._constant(self.rules.currency)
        return self._record(
            {
                "taxableAmountCurrency": currency,
                "taxableAmountValue": tax["taxable_amount"],
                "taxAmountCurrency": currency,
                "taxAmountValue": tax["tax_amount"],
                "taxSchemeId": tax["tax_scheme_id"],
                "taxSchemeName": tax["tax_scheme_name"],
                "taxPercent": tax["tax_percent"],
                "baseUnitMeasureUnitCode": tax["unit_code"],
                "baseUnitMeasureValue": tax["unit_count"],
                "perUnitAmoutCurrencyCode": tax["unit_currency"],
                "perUnitAmoutValue": tax["per_unit_amount"],
            }
        )

    def _line_discount(self, line: Record) -> Column:
        currency = self._constant(self.rules.currency)
        discount = format_line_discount(line, self.style)
        return self._record(
            {
                "amountValue": discount["amount"],
                "amountAllowanceChargeCurrencyCode": currency,
                "idAllowanceCharge": self._constant("1"),
                "chargeIndicator": discount["charge_indicator"],
                "allowaneChargeReasonCode": discount["reason_code"],
                "allowaneChargeReason": discount["reason"],
                "multiplierFactorNumeric": discount["percent"],
                "baseAmountAllowanceChargeCurrencyCode": currency,
                "baseAmountValue": discount["base_amount"],
            }
        )

    def _payment(self, payment: Column, index: Column) -> Column:
        """Build a payment method entry using the POS payment code. No amount is included."""
        return self._record(
            {
                "paymentMeansId": (index + 1).cast("string"),
                "paymentMeansCode": self._text(payment["payment_code"]),
                "paymentDueDate": self._text(format_iso_date(F.col("fecha"))),
                "paymentID": self._text(payment["payment_name"]),
            }
        )

    def _constant(self, text: str) -> Value:
        return F.lit(text)

    def _text(self, text: Column) -> Value:
        """Render a string from the source tables or rules, which may contain any character."""
        return text

    def _number(self, number: Column) -> Value:
        return number

    def _record(self, fields: Mapping[str, Value]) -> Column:
        return to_struct(fields)

    def _list(self, array_col: str, build_entry: Callable[..., Column]) -> Value:
        """Build an array of entries, or null if empty so that the key is omitted from the JSON."""
        return F.when(F.size(array_col) > 0, F.transform(array_col, build_entry))

    def _list_of_one(self, entry: Column) -> Value:
        return F.array(entry)


class _JsonLayout(DocumentLayout):
    """Builds the document sections as JSON strings."""

    def line(self, line: Record) -> Column:
        """Serialize a standard line with no nulls in one concat; fall back to a struct otherwise."""
        fast_path = _StandardLineLayout(self.style, self.rules).any_line(
            _as_standard_line(line)
        )
        line_struct = DocumentLayout(self.style, self.rules).any_line(line)
        return F.coalesce(
            F.when(_is_standard_line(line), fast_path), as_json(line_struct)
        )

    def _constant(self, text: str) -> Value:
        return text

    def _text(self, text: Column) -> Value:
        return escaped(text)

    def _number(self, number: Column) -> Value:
        return Unquoted(number.cast("string"))

    def _record(self, fields: Mapping[str, Value]) -> Column:
        return json_object(fields)

    def _list(self, array_col: str, build_entry: Callable[..., Column]) -> Value:
        entries = F.concat_ws(",", F.transform(array_col, build_entry))
        return Unquoted(json_array(F.when(F.size(array_col) > 0, entries)))

    def _list_of_one(self, entry: Column) -> Value:
        return Unquoted(json_array(entry))


class _StandardLineLayout(_JsonLayout):
    """Builds the JSON string for a non-bag line, or null if any value is null."""

    def _record(self, fields: Mapping[str, Value]) -> Column:
        filtered = {
            name: value
            for name, value in fields.items()
            if not name.startswith(_BAG_KEYS)
        }
        return complete_json_object(filtered)

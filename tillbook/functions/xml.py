"""XML serialization of invoices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import Rules
from tillbook.functions.dates import format_iso_date
from tillbook.functions.money import amount_text
from tillbook.functions.records import Record

# Matches any character that XML 1.0 does not allow.
_INVALID_XML_CHARS_PATTERN = (
    r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)
# Escape "&" first to avoid double escaping. An unescaped carriage return parses as a line feed.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}


def escape_xml(text: Column) -> Column:
    """Escape a string for XML and remove invalid characters. Null becomes an empty string."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), _INVALID_XML_CHARS_PATTERN, "")
    for character, reference in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(reference))
    return text


def _build_element(tag: str, *content: Column, **attributes: Column) -> Column:
    pairs = (
        F.format_string(f' {name}="%s"', escape_xml(text))
        for name, text in attributes.items()
    )
    return F.concat(F.lit(f"<{tag}"), *pairs, F.lit(">"), *content, F.lit(f"</{tag}>"))


def build_invoice_xml(invoice: Record, rules: Rules) -> Column:
    """Build the XML from an invoice summary and its ticket's ``fecha`` and printed ``lines``."""

    def build_numbered_line(line: Column) -> Column:
        code = escape_xml(line["codigo"])
        quantity = escape_xml(amount_text(line["cantidad"]))
        xml = _build_element(
            "Line", _build_element("ID", code), _build_element("Quantity", quantity)
        )
        return F.struct(line["line_id"].cast("int").alias("number"), xml.alias("xml"))

    amount = escape_xml(amount_text(invoice("payable_amount")))
    return _build_element(
        "Invoice",
        _build_element("ID", escape_xml(invoice("invoice_id"))),
        _build_element("IssueDate", escape_xml(format_iso_date(invoice("fecha")))),
        _build_element("Customer", escape_xml(invoice("customer"))),
        _build_element("TotalAmount", amount, currencyID=F.lit(rules.currency)),
        F.array_join(
            F.sort_array(F.transform(invoice("lines"), build_numbered_line))["xml"], ""
        ),
    )

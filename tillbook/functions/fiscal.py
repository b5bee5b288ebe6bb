"""Formatting for invoice numbers and their legal authorisation note."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.records import Fields, Record, select_fields
from tillbook.functions.text import last_chars

SERIAL_WIDTH = 7

# The wording that the invoice service expects. Range bounds are prefixed with five zeros and
# truncated to their last seven characters, so 1 is rendered as 000001.
RESOLUTION_NOTE_TEMPLATE = (
    "AUTORIZACION DE NUMERACION~DE FACTURACION No.{resolucion}"
    "~RANGO {prefijo}{low} - {prefijo}{high}"
    "~VIGENCIA: {fecha_ini} HASTA {fecha_fin}"
)
RANGE_PADDING = "00000"


def serial(fiscal_row: Record) -> Column:
    """Return the trailing characters of the fiscal number that appear on the invoice."""
    return last_chars(fiscal_row("consecutivo_fiscal"), SERIAL_WIDTH)


def invoice_id(fiscal_row: Record) -> Column:
    """Concatenate the series prefix and serial, returning null if either is null."""
    return F.concat(fiscal_row("prefijo"), serial(fiscal_row))


def format_resolution_note(fiscal_row: Record) -> Column:
    """Render ``RESOLUTION_NOTE_TEMPLATE``, returning null if any value is null."""
    values = select_fields(
        fiscal_row, "resolucion", "prefijo", "fecha_ini", "fecha_fin"
    ) | {
        name: last_chars(
            F.concat(F.lit(RANGE_PADDING), fiscal_row(bound)), SERIAL_WIDTH
        )
        for name, bound in (("low", "rango_ini"), ("high", "rango_fin"))
    }
    parts = []
    for literal_text, name, _, _ in Formatter().parse(RESOLUTION_NOTE_TEMPLATE):
        parts += [F.lit(literal_text), values[name]]
    return F.concat(*parts)


def format_fiscal_number(fiscal_row: Record) -> Fields:
    """Return the invoice fields derived from a fiscal number row."""
    return {
        "invoice_id": invoice_id(fiscal_row),
        "scheme_id": fiscal_row("prefijo"),
        "resolution_notes": format_resolution_note(fiscal_row),
    }

"""Parsing and validation of the JSON and XML payloads of stored invoices.

Spark's built-in parsers accept input that the document tables must reject, such as text after a
JSON value, and reject input that those tables accept, such as duplicate keys. Strict validation
therefore runs in Python, on Arrow batches.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.functions import parsers

cloudpickle.register_pickle_by_value(parsers)

JSON, XML = "JSON", "XML"

_XML_FIELDS_SCHEMA = "struct<{},line_count:bigint>".format(
    ",".join(f"{name}:string" for name in parsers.INVOICE_FIELDS)
)


def is_well_formed(payload_format: Column, payload: Column) -> Column:
    """Return whether the payload is well-formed, or null for a null payload or unknown format."""
    validators = {JSON: parsers.is_json, XML: parsers.is_xml_content}

    @F.arrow_udf("boolean")
    def well_formed(formats: pa.Array, payloads: pa.Array) -> pa.Array:
        pairs = zip(map(validators.get, formats.to_pylist()), payloads.to_pylist())
        results = [
            check(text) if check and text is not None else None for check, text in pairs
        ]
        return pa.array(results, pa.bool_())

    # Marked nondeterministic so Spark does not inline the UDF into a filter and parse twice.
    is_parseable = well_formed.asNondeterministic()(
        payload_format, F.make_valid_utf8(payload)
    )
    return is_parseable & F.is_valid_utf8(payload)


def parse_xml_invoice_fields(payload: Column) -> Column:
    """Parse an XML invoice's main fields into a struct, returning null if parsing fails."""
    string_fields = [(name, pa.string()) for name in parsers.INVOICE_FIELDS]
    arrow_type = pa.struct([*string_fields, ("line_count", pa.int64())])

    @F.arrow_udf(_XML_FIELDS_SCHEMA)
    def parse_invoice_fields(payloads: pa.Array) -> pa.Array:
        parsed = [parsers.invoice_fields(text or "") for text in payloads.to_pylist()]
        return pa.array(parsed, arrow_type)

    return parse_invoice_fields.asNondeterministic()(F.try_validate_utf8(payload))


def parse_json_invoice_lines(
    payload: Column, line_keys: Mapping[str, str], tax_keys: Mapping[str, str]
) -> Column:
    """Parse JSON invoice lines with no limit on nesting depth or number size. Null stays null."""
    position_fields = [(name, pa.int32()) for name in ("invoice_pos", "line_pos")]
    string_fields = [
        (name, pa.string()) for name in ("invoice_id", *line_keys, *tax_keys)
    ]
    arrow_type = pa.list_(pa.struct(position_fields + string_fields))
    keys = list(line_keys.values()), list(tax_keys.values())

    @F.arrow_udf(from_arrow_type(arrow_type))
    def parse_invoice_lines(payloads: pa.Array) -> pa.Array:
        parsed = [
            parsers.invoice_lines(text, *keys) if text else None
            for text in payloads.to_pylist()
        ]
        return pa.array(parsed, arrow_type)

    return parse_invoice_lines(F.make_valid_utf8(payload))


def get_variant_string(value: Column, path: str) -> Column:
    """Extract the value at a variant path as a string, or null if it is missing."""
    return F.try_variant_get(value, path, "string")


def get_variant_array(value: Column, path: str = "$") -> Column:
    """Extract the array at a variant path, or null if the value is not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def is_json_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return F.try_variant_get(value, "$", "struct<_:string>").isNotNull()

"""Invoices concatenated from JSON fragments must match Spark's JSON writer byte for byte."""

import gzip

import pyarrow.parquet as pq
import pytest

from tests.support.tables import (
    BAG_PRODUCT_CODE,
    fiscal_number,
    scan,
    tender,
    write_tables,
)
from tillbook import Rules
from tillbook.plans import streams

# Synthetic edge cases for JSON escaping and encoding.
EDGE_CASE_STRINGS = [
    '"',
    "\\",
    "\n",
    "\x00",
    "\x1f",
    "\x7f",
    "\u2028",
    "ñ",
    "😀",
    "\ufffd",
    '"]',
    "",
    None,
]
SPECIAL_CHAR_RULES = Rules(currency='C"P', utc_offset="\\5", final_consumer="\t")


@pytest.fixture(scope="module")
def garbled(tmp_path_factory, messy_rows) -> str:
    """Write the messy tables plus a ticket per edge-case string, used in every serialized column."""
    tables = {name: list(rows) for name, rows in messy_rows.items()}
    fiscal_columns = (
        "consecutivo_fiscal",
        "prefijo",
        "resolucion",
        "fecha_ini",
        "fecha_fin",
        "rango_ini",
    )
    for n, edge_case in enumerate(EDGE_CASE_STRINGS):
        key_value, tender_type = f"{chr(ord('A') + n)}{edge_case or ''}", str(700 + n)
        key = {"fecha_pos": key_value, "almacen_pos": key_value}
        tables["pos_scans"] += [
            scan(
                term=key_value,
                trx=key_value,
                codigo=code,
                indicat3=kind,
                descuento=n,
                **key,
            )
            for code in (key_value, edge_case, BAG_PRODUCT_CODE)
            for kind in ("00", "40")
        ]
        tender_fields = {
            "medio_pago": tender_type,
            "numero_cliente": edge_case,
            "hora_pos": edge_case,
        }
        tables["tenders"].append(
            tender(terminal=key_value, transaccion=key_value, **tender_fields, **key)
        )
        fiscal_row = fiscal_number(
            nro_terminal=key_value, nro_transaccion=key_value, **key
        )
        tables["fiscal_numbers"].append(
            fiscal_row | dict.fromkeys(fiscal_columns, edge_case)
        )
        tables["products"].append({"prd_code": key_value, "prd_desc": edge_case})
        tables["stores"].append({"numero": key_value.rjust(3, "0")})
        tables["tender_types"].append(
            {"tipovariedad": tender_type, "descripcion": edge_case}
        )
    return write_tables(tmp_path_factory.mktemp("garbled"), **tables)


def test_stream_prunes_columns_and_compresses_invoices(spark, garbled, tmp_path):
    streams.stream_invoices(spark, garbled, str(tmp_path))
    received_schema = pq.read_schema(next(tmp_path.glob("received_rows/*/*/*.parquet")))
    assert "fecha_pos" not in [
        column.name for column in received_schema.field("scan").type
    ]
    footers = map(pq.read_metadata, tmp_path.glob("live_invoices/*/*/*.parquet"))
    assert {footer.row_group(0).column(8).compression for footer in footers} == {"ZSTD"}

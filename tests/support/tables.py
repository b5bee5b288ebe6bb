"""Factories for valid synthetic source rows. Tests override only the fields they exercise."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.sources.schemas import SCHEMAS

BAG_PRODUCT_CODE = "108046853797"
SOLD_AT = datetime(2024, 3, 15, 14, 5)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(5,2)": pa.decimal128(5, 2),
}
_SALE_DEFAULTS = {
    "fecha_pos": "20240315",
    "almacen_pos": "02",
    "fecha_carga": SOLD_AT + timedelta(hours=1),
}
_TIME_DEFAULTS = {"hora_pos": "1405", "fecha_hora": SOLD_AT}
_DOCUMENT_KEY_DEFAULTS = {
    "prefijo": "FE02",
    "fecha_pos": SOLD_AT,
    "transaccion": "0042",
    "terminal": "007",
    "tienda_pos": "02",
}


def scan(**overrides) -> dict:
    return (
        _SALE_DEFAULTS
        | _TIME_DEFAULTS
        | {
            "term": "007",
            "trx": "0042",
            "codigo": "101",
            "cantidad": 1,
            "precio": 11900,
            "descuento": 0,
            "iva": 1900,
            "neto": 10000,
            "porcentaje": 19,
            "indicat3": "00",
            "remision": "0",
            "rec1": "0",
            "family": "1",
            "desc_iva": "GENERAL",
        }
        | overrides
    )


def tender(**overrides) -> dict:
    return (
        _SALE_DEFAULTS
        | _TIME_DEFAULTS
        | {
            "terminal": "0007",
            "transaccion": "0042",
            "medio_pago": "11",
            "valor": 11900,
            "numero_cliente": "000012345678",
            "cuotas": "03",
        }
        | overrides
    )


def fiscal_number(**overrides) -> dict:
    return (
        _SALE_DEFAULTS
        | {
            "nro_terminal": "0007",
            "nro_transaccion": "0042",
            "consecutivo_fiscal": "0000001234",
            "prefijo": "FE02",
            "resolucion": "900002",
            "fecha_ini": "2024-01-01",
            "fecha_fin": "2024-12-31",
            "rango_ini": "1",
            "rango_fin": "5000000",
        }
        | overrides
    )


def json_document(**overrides) -> dict:
    return (
        _DOCUMENT_KEY_DEFAULTS
        | {"id_transaccion": 1, "consecutivo": "0001234", "json_texto": "[]"}
        | overrides
    )


def change(seq: int, **overrides) -> dict:
    return (
        _DOCUMENT_KEY_DEFAULTS
        | {
            "seq": seq,
            "op": "UPDATE",
            "txn_id": seq,
            "txn_ts": SOLD_AT + timedelta(minutes=seq),
            "id_transaccion": 1,
            "numero": "0001234",
            "xml_texto": "<Invoice/>",
            "estado": 1,
            "fecha_proceso": SOLD_AT,
        }
        | overrides
    )


def submission(submission_id: int, payload_format: str | None, **overrides) -> dict:
    return (
        _DOCUMENT_KEY_DEFAULTS
        | {
            "envio_id": submission_id,
            "formato": payload_format,
            "numero": "0001234",
            "estado": 1,
            "texto": "<Invoice/>" if payload_format == "XML" else "[]",
            "fecha_proceso": SOLD_AT,
        }
        | overrides
    )


def append_parquet_file(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a source table. Missing columns are written as null."""
    columns = {}
    for column, data_type in re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SCHEMAS[name]):
        values = [row.get(column) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    table_path = Path(folder) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), table_path / f"{uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables and return their folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)

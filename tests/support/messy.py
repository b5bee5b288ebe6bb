"""Small synthetic source tables with a wide range of data quality issues.

Values are sampled from short lists to produce key collisions, ties and amounts that net to zero.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import BAG_PRODUCT_CODE, fiscal_number, scan, tender

# The sales span a month boundary and the hour skipped when DST starts in New York.
DAYS = ("20230131", "20230209", "20230312")
STORES = ("01", "01", "01", "02", "103", "09", "12345")
PRODUCT_CODES = (
    BAG_PRODUCT_CODE,
    BAG_PRODUCT_CODE,
    "101",
    "102",
    "103",
    "104",
    "té1",
    "TÉ1 ",
    "TE1",
    "unlisted",
    "",
)
CUSTOMERS = (
    "999999999999",
    "999999999999",
    "000012345",
    "12345",
    "12354",
    "1234",
    "123455",
    "12945",
    "ab1",
    "AB1",
    "777",
    "7",
    "0000",
    "",
    " 777",
    "222222222222",
    "😀2",
)
REGISTERED_CUSTOMERS = (
    "12345",
    "12345",
    "AB1",
    "0777",
    "77",
    "8",
    "",
    "222222222222",
    "12",
    "2😀",
    None,
)
AMOUNTS = ("11900", "2.01", "0.004", "0.005", "1234.9650", "-500.555", "99.5", "-0.004")
PRICES = ("11900", "2.01", "1234.9650", "-500.555", "99.5")
INDICATORS = ("00", "00", "00", "09", "40", "49")


class RandomValueGenerator(Random):
    """Generates mostly valid values, with occasional nulls and edge cases."""

    def mostly(self, default, *edge_cases, chance: float = 0.06):
        return self.choice((None, *edge_cases)) if self.random() < chance else default

    def one_of(self, *values):
        return self.choice(values)

    def moment(self, day: str) -> datetime:
        minutes = self.one_of(0, 15, 30, 60, 90, 135, 150, 151, 1410, 1439)
        micros = self.one_of(0, 0, 0, 1, 999_999)
        return datetime.strptime(day, "%Y%m%d") + timedelta(
            minutes=minutes, microseconds=micros
        )

    def loaded(self, sold_at: datetime) -> datetime | None:
        return self.mostly(
            sold_at + timedelta(hours=self.one_of(*[1] * 12, 24, 25, 30, 100))
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all thirteen source tables, keyed by table name."""
    rng = RandomValueGenerator(seed)
    tickets = [_make_ticket(rng) for _ in range(160)]
    tables = {
        "pos_scans": [row for ticket in tickets for row in _make_scans(rng, ticket)],
        "tenders": [row for ticket in tickets for row in _make_tenders(rng, ticket)],
        "fiscal_numbers": [row for ticket in tickets for row in _numbers(rng, ticket)],
        "json_documents": [
            _make_stored_document(rng, ticket, document_id)
            for document_id, ticket in enumerate(tickets[:12], 1)
        ],
        "document_changes": _make_changes(rng, tickets),
        "document_inbox": [
            _make_submission(rng, submission_id)
            for submission_id in rng.sample(range(900), 120)
        ],
        "customer_registry": [{"cedula": number} for number in REGISTERED_CUSTOMERS],
        "new_customers": [
            {"numero_documento": n} for n in ("12345", "777", "777", "13245", None)
        ],
        **_make_lookup_tables(),
    }
    for name, rows in _edge_case_tickets().items():
        tables[name] += rows
    tables["refund_links"] = [
        _make_refund_link(rng, tickets, link_id) for link_id in range(400)
    ]
    voided_ticket = {"day": DAYS[0], "store": "02", "till": "7", "trx": "3"}
    tables["refund_links"].append(_make_refund_link(rng, [voided_ticket], 400))
    return tables


def _make_refund_link(
    rng: RandomValueGenerator, tickets: list[dict], link_id: int
) -> dict:
    refund, sale = rng.choices(tickets, k=2)
    key_values = [
        ticket[field]
        for ticket in (refund, sale)
        for field in ("day", "store", "till", "trx")
    ]
    columns = """fecha_pos almacen_pos terminal transaccion
        fecha_venta almacen_venta terminal_venta transaccion_venta"""
    return {"enlace_id": link_id, **dict(zip(columns.split(), key_values))}


def _edge_case_tickets() -> dict[str, list[dict]]:
    """Build tickets too rare to sample reliably: late invalid tender, null timestamp, fully voided."""
    sale_fields = {"fecha_pos": DAYS[0], "fecha_carga": datetime(2023, 1, 31, 23)}
    late_fields = {"fecha_carga": datetime(2023, 2, 1, 6), "medio_pago": "X1"}
    void_scan = scan(trx="3", neto=-10000, **sale_fields)
    return {
        "pos_scans": [*(scan(trx=trx, **sale_fields) for trx in "123"), void_scan],
        "tenders": [
            tender(transaccion="1", **sale_fields),
            tender(transaccion="1", **sale_fields | late_fields),
            tender(transaccion="2", fecha_hora=None, **sale_fields),
        ],
        "fiscal_numbers": [
            fiscal_number(nro_transaccion=trx, **sale_fields) for trx in "12"
        ],
    }


def _make_lookup_tables() -> dict[str, list[dict]]:
    products = [
        (BAG_PRODUCT_CODE, "BOLSA"),
        ("101", 'CAFÉ "MOLIDO" 1/2 KG\tEXTRA'),
        ("102", None),
        ("102 ", "PAN"),
        ("103", "😀" * 20),
        ("103", "😀" * 19),
        ("Té1", ""),
        ("TE1", "TE VERDE"),
        (None, "NADA"),
    ]
    stores = [
        ("001", "FV"),
        ("002", "se"),
        ("103", "SE"),
        ("103", None),
        ("345", "FV"),
        (None, "SE"),
    ]
    tender_types = [
        ("11", "EFECTIVO", "10"),
        ("41", "CREDITO", "48"),
        ("41", None, "72"),
        ("17", "BONO", None),
        ("22", "CHEQUE", "29"),
        ("52", "VALE", "72"),
        ("52", "VALE", "72"),
        ("81", "DCTO", "10"),
        (None, "NINGUNO", "10"),
    ]
    authority_codes = [
        ("10", "Efectivo"),
        ("48", None),
        ("72", "a"),
        ("72", "b"),
        ("ZZZ", "Otro"),
        ("ZZZ", "Otro"),
        (None, "x"),
    ]

    def to_dicts(columns: str, values: list[tuple]) -> list[dict]:
        return [dict(zip(columns.split(), row)) for row in values]

    return {
        "products": to_dicts("prd_code prd_desc", products),
        "stores": to_dicts("numero prefijo", stores),
        "tender_types": to_dicts("tipovariedad descripcion codigo_dian", tender_types),
        "authority_codes": to_dicts("codigo descripcion", authority_codes),
    }


def _make_ticket(rng: RandomValueGenerator) -> dict:
    day = rng.choice(DAYS)
    return {
        "day": rng.mostly(day, "20230230", "2023", "", "a/b=c"),
        "store": rng.mostly(rng.choice(STORES), chance=0.02),
        "till": rng.one_of("1", "1", "2"),
        "trx": str(rng.randint(1, 40)),
        "sold": rng.moment(day),
        "customer": rng.choice(CUSTOMERS),
        "serial": rng.randint(1, 120),
    }


def _make_common_fields(rng: RandomValueGenerator, ticket: dict) -> dict:
    sold_at = ticket["sold"]
    return {
        "fecha_pos": ticket["day"],
        "almacen_pos": ticket["store"],
        "hora_pos": rng.mostly(f"{sold_at:%H%M}", "7", ""),
        "fecha_hora": rng.mostly(
            sold_at, sold_at + timedelta(minutes=45), sold_at - timedelta(days=1)
        ),
        "fecha_carga": rng.loaded(sold_at),
    }


def _make_scans(rng: RandomValueGenerator, ticket: dict) -> list[dict]:
    rows = []
    for _ in range(rng.one_of(0, 1, 1, 2, 3, 4, 14)):
        amounts = {
            "cantidad": rng.mostly(rng.one_of("1", "2", "0.335", "-1")),
            "precio": rng.mostly(rng.choice(PRICES), "0", "12e6", chance=0.04),
            "descuento": rng.mostly(rng.one_of("0", "0", "1.005", "900")),
            "iva": rng.mostly(rng.choice(AMOUNTS)),
            "neto": rng.mostly(rng.choice(AMOUNTS), "0"),
        }
        row = (
            _make_common_fields(rng, ticket)
            | amounts
            | {
                "term": rng.mostly(
                    ticket["till"].zfill(3), ticket["till"], chance=0.03
                ),
                "trx": rng.mostly(
                    ticket["trx"].zfill(4), ticket["trx"], "9" + ticket["trx"].zfill(4)
                ),
                "codigo": rng.mostly(rng.choice(PRODUCT_CODES)),
                "porcentaje": rng.mostly(
                    rng.one_of("19", "19", "0", "2.5", "100"), "-100", "-150"
                ),
                "indicat3": rng.mostly(rng.choice(INDICATORS), "", " 9", "1", "A0"),
                "remision": rng.mostly("0", "7"),
                "rec1": rng.mostly("0", "1"),
                "family": rng.mostly("1", "2", chance=0.3),
                "desc_iva": rng.mostly("GENERAL"),
            }
        )
        void_scan = row | {
            name: value and -Decimal(value) for name, value in amounts.items()
        }
        rows += [
            row,
            *rng.one_of([], [], [], [row], [void_scan], [row | {"indicat3": "01"}]),
        ]
    return rows


def _make_till_number(rng: RandomValueGenerator, ticket: dict) -> str | None:
    return rng.mostly(ticket["till"].zfill(4), "100" + ticket["till"], chance=0.03)


def _make_tenders(rng: RandomValueGenerator, ticket: dict) -> list[dict]:
    tender_codes = (
        "11",
        "11",
        "11",
        "41",
        "17",
        "22",
        "52",
        "81",
        "82",
        "83",
        "83",
        "84",
        "99",
    )
    rows = []
    for _ in range(rng.one_of(0, 1, 1, 1, 2, 2, 3, 5)):
        row = _make_common_fields(rng, ticket) | {
            "terminal": _make_till_number(rng, ticket),
            "transaccion": rng.mostly(ticket["trx"].zfill(4), ticket["trx"]),
            "medio_pago": rng.mostly(rng.choice(tender_codes), "", " 81", "X1", "11\n"),
            "valor": rng.mostly(rng.choice(AMOUNTS), "0"),
            "numero_cliente": rng.mostly(ticket["customer"], "777"),
            "cuotas": rng.mostly(
                rng.one_of("00", "12", "6"), "", " 03 ", "NA", "-1", chance=0.1
            ),
        }
        rows += [row] * rng.one_of(1, 1, 1, 2)
    return rows


def _numbers(rng: RandomValueGenerator, ticket: dict) -> list[dict]:
    rows = []
    for serial in [ticket["serial"], rng.randint(1, 120)][
        : rng.one_of(0, 1, 1, 1, 1, 1, 2, 2)
    ]:
        row = _make_common_fields(rng, ticket) | {
            "nro_terminal": _make_till_number(rng, ticket),
            "nro_transaccion": ticket["trx"],
            "consecutivo_fiscal": rng.mostly(
                f"{serial:010}", str(serial), "12a", "9" * 18, "9" * 19
            ),
            "prefijo": rng.mostly("FV01", "FV01  ", "FV0123", "F"),
            "resolucion": rng.mostly("900", "901", chance=0.2),
            "fecha_ini": rng.mostly(
                "2023-01-31", "2023-02-09", "2023-2-9", "31/01/2023", chance=0.2
            ),
            "fecha_fin": rng.mostly(
                "2023-03-12", "2023-02-08", "2023-02-30", chance=0.2
            ),
            "rango_ini": rng.mostly("1", "10", "500", " 1"),
            "rango_fin": rng.mostly("100", "9" * 18, "100\n"),
        }
        rows += [row] * rng.one_of(*[1] * 9, 2)
    return rows


def _make_document_key_fields(rng: RandomValueGenerator, ticket: dict) -> dict:
    return {
        "prefijo": "FV01",
        "fecha_pos": ticket["sold"],
        "transaccion": ticket["trx"].zfill(rng.one_of(1, 4)),
        "terminal": ticket["till"].zfill(rng.one_of(1, 3, 4)),
        "tienda_pos": ticket["store"] or "01",
    }


def _make_stored_document(
    rng: RandomValueGenerator, ticket: dict, document_id: int
) -> dict:
    return _make_document_key_fields(rng, ticket) | {
        "id_transaccion": document_id,
        "consecutivo": f"{ticket['serial']:07}",
        "json_texto": json.dumps([{"invoiceId": "FV01", "lines": [{"lineId": "1"}]}]),
    }


def _make_changes(rng: RandomValueGenerator, tickets: list[dict]) -> list[dict]:
    rows = []
    # Sample sequence numbers from a wide range so the output tables have several partitions.
    for seq in rng.sample(range(3_000_000), 260):
        document_index = rng.one_of(0, rng.randrange(45), rng.randrange(45))
        ticket = rng.mostly(tickets[document_index]) or rng.choice(tickets[:45])
        total = rng.one_of("11900", "11900", "11900", "2.01", "n/a")
        row = _make_document_key_fields(rng, ticket) | {
            "seq": seq,
            "op": rng.one_of(
                "INSERT", "UPDATE", "UPDATE", "UPDATE", "UPDATE", "DELETE", "update"
            ),
            "txn_id": seq // 400_000 * 400_000,
            "txn_ts": rng.moment(rng.choice(DAYS))
            + timedelta(minutes=rng.one_of(0, 1)),
            "id_transaccion": document_index * 50_000 + 1,
            "numero": f"{ticket['serial']:07}",
            "xml_texto": f"<Invoice><TotalAmount>{total}</TotalAmount></Invoice>",
            "xml_cufe": rng.mostly(f"code{document_index % 30}", "", chance=0.3),
            "xml_qr": rng.mostly("qr", "QR"),
            "estado": rng.one_of(0, 1, 1, 2, 3, 3, 4, 7, 7),
            "observaciones": rng.one_of(None, "revisar"),
            "fecha_proceso": ticket["sold"],
        }
        rows += [row] * rng.one_of(1, 1, 1, 2)
    return rows


def _make_submission(rng: RandomValueGenerator, submission_id: int) -> dict:
    payload_format = rng.mostly(rng.one_of("JSON", "XML"), "json", "PDF")
    return {
        "envio_id": submission_id,
        "formato": payload_format,
        "id_transaccion": rng.one_of(
            None, None, 1, 20, 21, 50_001, 100_001, 150_001, 2_200_002
        ),
        "prefijo": rng.mostly("FV01", "FV01   ", "FV012"),
        "numero": rng.mostly(str(submission_id), "12345678901"),
        "texto": rng.mostly(
            "[]" if payload_format == "JSON" else "<a/>", "<[", "", chance=0.1
        ),
        "xml_cufe": rng.one_of(None, "code"),
        "fecha_pos": rng.mostly(datetime(2023, 3, 1), chance=0.02),
        "transaccion": "1",
        "terminal": rng.mostly("😀😀😀😀", "00001", chance=0.02),
        "tienda_pos": "01",
        "estado": rng.mostly(rng.one_of(0, 1, 3, 7), 32767, 32768),
        "fecha_proceso": rng.mostly(datetime(2023, 3, 1)),
    }

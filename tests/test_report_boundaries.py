"""Boundary-value tests for each report, with expected results calculated by hand.

By default, all rows belong to the same ticket: 10,000 net and 1,900 VAT, paid in full.
"""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from typing import NamedTuple

import pytest

from tests.support.tables import (
    BAG_PRODUCT_CODE,
    SOLD_AT,
    change,
    fiscal_number,
    json_document,
    scan,
    tender,
    write_tables,
)
from tillbook.plans import documents, invoicing, reports, steps
from tillbook.plans.common import read_tickets
from tillbook.routines import register_sql

VOID_VALUES = {"cantidad": -1, "precio": -11900, "iva": -1900, "neto": -10000}


class ReportCase(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def time_after_sale(seconds: float) -> datetime:
    return SOLD_AT + timedelta(seconds=seconds)


def numbered(trx: int, serial: int | str, **overrides) -> dict:
    return fiscal_number(
        nro_transaccion=str(trx), consecutivo_fiscal=str(serial), **overrides
    )


CASES = {
    reports.monthly_vat_return: ReportCase(
        {
            "pos_scans": [
                scan(),
                scan(trx="2", **VOID_VALUES),
                scan(codigo=BAG_PRODUCT_CODE),
                scan(almacen_pos="9"),
            ],
            "stores": [
                {"numero": "009", "prefijo": "SE"},
                {"numero": "002", "prefijo": "se"},
            ],
        },
        "kind line_count sales_vat refund_vat vat_due",
        [("own", 2, 1900, -1900, 0)],
    ),
    reports.vat_return_reconciliation: ReportCase(
        {
            "pos_scans": [
                *(scan(trx=n) for n in "1234"),
                scan(trx="5", **VOID_VALUES),
                scan(codigo=BAG_PRODUCT_CODE),
            ],
            "document_changes": [
                *(
                    change(n, id_transaccion=n, transaccion=trx, estado=status)
                    for n, (trx, status) in enumerate(
                        zip("1122334", (4, 3, 4, 4, 4, 2, 3))
                    )
                ),
                change(9, id_transaccion=6, op="DELETE"),
            ],
        },
        "standing tickets vat",
        [
            ("accepted", 1, 1900),
            ("no_document", 2, 0),
            ("pending", 1, 1900),
            ("rejected", 1, 1900),
        ],
    ),
    reports.bag_levy_report: ReportCase(
        {
            "pos_scans": [
                scan(trx="1"),
                scan(codigo=BAG_PRODUCT_CODE, neto=60, indicat3="40"),
                scan(trx="2"),
            ]
        },
        "tickets bag_tickets levy misclassified_levy",
        [(3, 1, 60, 0)],
    ),
    reports.mandate_settlement: ReportCase(
        {
            "pos_scans": [
                scan(indicat3="4"),
                scan(indicat3="40", fecha_pos="20240316", **VOID_VALUES),
            ]
        },
        "fecha collected balance",
        [("20240315", 11900, 11900), ("20240316", -11900, 0)],
    ),
    reports.product_rate_history: ReportCase(
        {
            "pos_scans": [
                scan(),
                scan(porcentaje=5),
                scan(fecha_pos="20240320", porcentaje=5),
            ]
        },
        "first_day last_day rate scans stray_scans",
        [(date(2024, 3, 15), date(2024, 3, 20), 5, 3, 1)],
    ),
    reports.sales_rollup: ReportCase(
        {"pos_scans": [scan(), scan(family=None)]},
        "level family tickets neto",
        [
            (3, "1", 1, 10000),
            (3, None, 1, 10000),
            *((n, None, 1, 20000) for n in range(3)),
        ],
    ),
    reports.top_discounted_products: ReportCase(
        {
            "pos_scans": [scan(codigo=code, descuento=119) for code in "kjihgfedcba"]
            + [scan()]
        },
        "position product discount",
        [(position, code, 100) for position, code in enumerate("ABCDEFGHIJ", 1)],
    ),
    reports.payment_means_summary: ReportCase(
        {
            "tenders": [
                tender(),
                tender(valor=-11900, medio_pago=None),
                tender(medio_pago="81"),
            ]
        },
        "authority_code tender_count tickets amount share",
        [(None, 2, 1, 0, None)],
    ),
    reports.customer_statements: ReportCase(
        {
            "pos_scans": [scan()],
            "tenders": [tender(numero_cliente=n) for n in ("9", "010", "00")],
        },
        "customer tickets base vat",
        [("10", 1, 10000, 1900)],
    ),
    reports.till_day_close: ReportCase(
        {
            "pos_scans": [scan()],
            "tenders": [tender(medio_pago=n) for n in (None, "83", "84")],
        },
        "tickets first_invoice payments expense_discounts change_adjustments difference",
        [(1, None, 11900, 11900, 11900, 23800)],
    ),
    reports.void_report: ReportCase(
        {"pos_scans": [scan(), scan(**VOID_VALUES), scan(trx="2", neto="0.0001")]},
        "scans negative_scans negative_amount line_groups voided_groups voided_tickets",
        [(3, 1, -11900, 2, 1, 1)],
    ),
    reports.tender_reconciliation: ReportCase(
        {
            "pos_scans": [scan(trx=str(n)) for n in range(4)],
            "tenders": [
                tender(transaccion=str(n), valor=paid)
                for n, paid in enumerate(["11901", "11899", "11901.0001", "11898.9999"])
            ],
        },
        "trx status difference",
        [
            ("0002", "overpaid", Decimal("1.0001")),
            ("0003", "underpaid", Decimal("-1.0001")),
        ],
    ),
    reports.invoice_arithmetic_audit: ReportCase(
        {
            "pos_scans": [
                scan(trx="1", neto="10000.01"),
                scan(trx="2", neto="10000.02"),
            ],
            "tenders": [tender(transaccion="1"), tender(transaccion="2")],
        },
        "trx rule difference",
        [("0002", "tax_inclusive", Decimal("-0.02"))],
    ),
    reports.scan_vat_audit: ReportCase(
        {
            "pos_scans": [
                *(scan(iva=n) for n in (1899, 1901, "1901.0001")),
                scan(porcentaje=-100),
            ]
        },
        "expected_iva difference",
        [(1900, Decimal("1.0001"))],
    ),
    reports.reference_data_gaps: ReportCase(
        {
            "pos_scans": [scan(codigo=code) for code in ("te", "té", None)],
            "products": [{"prd_code": "TE"}, {"prd_code": "te "}],
        },
        "code problem matches uses",
        [("TE", "repeated", 2, 1), ("TÉ", "missing", 0, 1)],
    ),
    reports.fiscal_number_gaps: ReportCase(
        {
            "fiscal_numbers": [
                numbered(1, n) for n in (5, "006", 8, "9 ", 65_535, 65_536, 65_538)
            ]
        },
        "gap_start gap_end missing",
        [(7, 7, 1), (9, 65_534, 65_526), (65_537, 65_537, 1)],
    ),
    reports.duplicate_invoice_numbers: ReportCase(
        {
            "fiscal_numbers": [
                numbered(1, "91234567", fecha_carga=None),
                numbered(2, "1234567"),
                *[numbered(3, 3)] * 2,
            ]
        },
        "trx holders position",
        [("0002", 2, 1), ("0001", 2, 2)],
    ),
    reports.number_conflict_groups: ReportCase(
        {
            "fiscal_numbers": [
                numbered(*pair) for pair in [(1, 7), (2, 7), (2, 6), (3, 5), (3, 5)]
            ]
        },
        "trx group_id group_tickets group_numbers",
        [("0001", "FE026", 2, 2), ("0002", "FE026", 2, 2)],
    ),
    reports.authorisation_violations: ReportCase(
        {
            "fiscal_numbers": [
                *(numbered(1, serial) for serial in (0, 1, 5_000_000, 5_000_001)),
                numbered(2, 2, fecha_ini="2024-03-15", fecha_fin="2024-03-15"),
                numbered(3, 3, fecha_ini="2024-03-16"),
                numbered(4, 4, fecha_fin="2024-03-14"),
            ]
        },
        "consecutivo_fiscal reason",
        [
            ("0", "below_range"),
            ("5000001", "above_range"),
            ("3", "not_yet_valid"),
            ("4", "expired"),
        ],
    ),
    reports.authorisation_usage: ReportCase(
        {
            "fiscal_numbers": [
                numbered(1, serial, fecha_pos=f"202403{day:02}", rango_fin="10")
                for serial, day in [(1, 1), (2, 2), (4, 15), (11, 30)]
            ]
        },
        "used highest remaining recent days_left",
        [(3, 4, 6, 2, 42.0)],
    ),
    documents.acceptance_delay_report: ReportCase(
        {
            "document_changes": [
                change(n, id_transaccion=n, estado=3, txn_ts=time_after_sale(delay))
                for n, delay in enumerate([-0.5, 172_800, 172_800.9, 172_801])
            ]
        },
        "accepted overdue median_seconds p95_seconds",
        [(4, 1, 172_800, 172_801)],
    ),
    documents.status_transition_times: ReportCase(
        {
            "document_changes": [
                change(1),
                change(2, estado=2),
                change(3, txn_ts=SOLD_AT),
            ]
        },
        "from_status to_status moves max_seconds",
        [(1, 2, 1, 60.0), (2, 1, 1, 0.0)],
    ),
    documents.daily_status_backlog: ReportCase(
        {
            "document_changes": [
                change(1),
                change(2, estado=3, txn_ts=datetime(2024, 3, 17)),
            ]
        },
        "day estado documents",
        [
            (date(2024, 3, day), status, 1)
            for day, status in [(15, 1), (16, 1), (17, 3)]
        ],
    ),
    documents.rejection_causes: ReportCase(
        {
            "document_changes": [
                change(seq, estado=status, observaciones="bad total")
                for seq, status in enumerate([4, 4, 7, 4, 4, 3])
            ]
        },
        "cause rejections documents accepted_later",
        [("bad total", 2, 1, 1)],
    ),
    documents.document_reconciliation: ReportCase(
        {
            "fiscal_numbers": [numbered(42, 1), numbered(43, 2), numbered(44, 3)],
            "json_documents": [json_document(consecutivo="1", transaccion="42")],
            "document_changes": [
                change(n, id_transaccion=n, numero=str(n)) for n in (1, 2, 4)
            ],
        },
        "invoice_id status",
        [
            ("FE021", "ok"),
            ("FE022", "wrong_ticket"),
            ("FE023", "no_document"),
            ("FE024", "no_fiscal"),
        ],
    ),
    documents.duplicate_documents: ReportCase(
        {
            "document_changes": [
                change(1, xml_cufe=""),
                change(
                    2, id_transaccion=2, estado=3, terminal="7", numero="9", xml_cufe=""
                ),
            ]
        },
        "ground id_transaccion original_id copies same_payload",
        [("ticket", 1, 2, 2, True)],
    ),
    documents.uninvoiced_tickets: ReportCase(
        {
            "tenders": [
                tender(),
                tender(transaccion="1"),
                tender(transaccion="2", valor=None),
            ],
            "fiscal_numbers": [numbered(1, 1)],
            "customer_registry": [{"cedula": "12345678"}] * 2,
            "document_changes": [
                change(1, estado=4),
                change(2, id_transaccion=2, transaccion="1", op="DELETE"),
            ],
        },
        "trx amount has_number had_document",
        [("0001", 11900, True, True), ("0002", 0, False, False)],
    ),
    reports.feed_lateness: ReportCase(
        {
            "pos_scans": [
                scan(fecha_carga=datetime(2024, 3, 16, 5, 59, 59, 999_999)),
                scan(fecha_carga=datetime(2024, 3, 16, 6)),
                scan(fecha_carga=datetime(2024, 3, 18)),
                scan(fecha_carga=None),
            ],
            "tenders": [tender(fecha_pos="20240230")],
        },
        "source month row_count late_rows late_share max_days_late",
        [("pos_scans", "202403", 4, 2, 0.5, 3), ("tenders", "202402", 1, 0, 0, None)],
    ),
    steps.tax_entries: ReportCase(
        {"pos_scans": [scan(), scan(codigo=BAG_PRODUCT_CODE, neto=60)]},
        """taxableAmountCurrency taxableAmountValue taxAmountCurrency taxAmountValue taxSchemeId
        taxSchemeName taxPercent baseUnitMeasureUnitCode baseUnitMeasureValue
        perUnitAmoutCurrencyCode perUnitAmoutValue""",
        [("COP", "10000.00", "COP", "1960.00", "01", "IVA", "19.00", "", "", "", "")],
    ),
    invoicing.ticket_exceptions: ReportCase(
        {
            "pos_scans": [scan(precio=6 * 10**13)] * 2,
            "tenders": [tender()],
            "fiscal_numbers": [fiscal_number()],
            "stores": [{"numero": "002"}],
        },
        "reason withheld",
        [("wide_amount", False)],
    ),
}


@pytest.mark.parametrize("plan", CASES)
def test_report_boundary_values(spark, tmp_path, side_by_side, plan):
    def check(plan):
        tables, columns, expected = CASES[plan]
        result = plan(spark, write_tables(tmp_path / plan.__name__, **tables))
        assert Counter(result.select(columns.split()).collect()) == Counter(expected)

    side_by_side(check)


def test_audit_samples_one_percent_per_stratum_with_minimum_of_five(spark, tmp_path):
    strata = {"01": (4, 4), "02": (500, 5), "03": (501, 6)}
    numbers, expected = [], []
    for store, (stratum_size, sample_size) in strata.items():
        numbers += [
            numbered(trx, trx, almacen_pos=store) for trx in range(stratum_size)
        ] * 2
        keys = (f"audit1|20240315|{store}|007|{trx:04}" for trx in range(stratum_size))
        digests = sorted(sha256(key.encode()).hexdigest() for key in keys)
        expected += [
            (store, digest, stratum_size / sample_size)
            for digest in digests[:sample_size]
        ]
    sample_df = reports.audit_ticket_sample(
        spark, write_tables(tmp_path, fiscal_numbers=numbers)
    )
    assert sorted(sample_df.select("almacen", "lot", "weight").collect()) == expected


def test_total_overflow_is_reported_when_no_line_overflows(spark, tmp_path):
    lines = [scan(codigo=str(n), iva=9 * 10**13) for n in range(112)]
    folder = write_tables(tmp_path, pos_scans=[*lines, scan(trx="1", iva=9 * 10**13)])
    exceptions_df = invoicing.ticket_exceptions(spark, folder).filter(
        "reason = 'wide_amount'"
    )
    tickets_df = read_tickets(spark, folder).filter(
        "array_contains(reasons, 'wide_amount')"
    )
    assert exceptions_df.select("trx", "withheld").collect() == [("0042", False)]
    assert tickets_df.selectExpr("trx", "taxes[0].tax_amount").collect() == [
        ("0042", None)
    ]


def test_eligibility_ignores_store_and_till(spark, tmp_path):
    register_sql(spark, write_tables(tmp_path, customer_registry=[{"cedula": "7"}]))
    for arguments in ("'7'", "'7', '01'", "'7', NULL, '3'"):
        rows = spark.sql(f"SELECT * FROM eligibility({arguments})").collect()
        assert rows == [("7", True, "7: APTO F.E.")]

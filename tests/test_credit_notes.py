"""Tests for refund credit notes, with hand-computed expected values."""

import json
from pathlib import Path

from tests.support.tables import fiscal_number, scan, tender, write_tables
from tillbook.jobs.credit_notes import CREDIT_NOTES, UNCREDITED_REFUNDS
from tillbook.plans import invoicing
from tillbook.sources.output import OutputFolder

REFUND_VALUES = {"cantidad": -1, "precio": -11900, "iva": -1900, "neto": -10000}


def refund_link(
    link_id: int, refund_trx: str, sale_trx: str | None, **overrides
) -> dict:
    return {
        "enlace_id": link_id,
        "fecha_pos": "20240315",
        "almacen_pos": "02",
        "terminal": "0007",
        "transaccion": refund_trx,
        "fecha_venta": "20240315",
        "almacen_venta": "02",
        "terminal_venta": "7",
        "transaccion_venta": sale_trx,
        "motivo": "broken",
    } | overrides


def test_credit_notes_reduce_sale_balance_in_order(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        pos_scans=[
            scan(trx="1"),
            scan(trx="1"),
            *(scan(trx=trx, **REFUND_VALUES) for trx in "23456"),
        ],
        tenders=[tender(transaccion=trx) for trx in "123456"],
        # The sale has two invoices, and the second refund has no fiscal number.
        fiscal_numbers=[fiscal_number(nro_transaccion=trx) for trx in "112456"],
        stores=[{"numero": "002"}],
        refund_links=[
            *(refund_link(9 - int(trx), trx, "1") for trx in "23456"),
            refund_link(9, "5", "unknown"),
        ],
    )
    notes = invoicing.credit_note_balances(spark, folder).collect()
    assert sorted((note.trx, *note[6:]) for note in notes) == [
        ("0002", 1, 11900, 23800, 11900, False),
        ("0004", 2, 11900, 23800, 0, False),
        ("0006", 3, 11900, 23800, -11900, True),
    ]


def test_long_refund_lines_are_sorted_across_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.operators.long_tickets.SLICE_LINES", 10)
    codes = [str(n) for n in range(300)]
    folder = write_tables(
        tmp_path,
        pos_scans=[
            scan(trx="1"),
            *(scan(trx="2", codigo=code, **REFUND_VALUES) for code in [*codes, None]),
        ],
        tenders=[tender(transaccion=trx) for trx in "12"],
        fiscal_numbers=[fiscal_number(nro_transaccion=trx) for trx in "12"],
        stores=[{"numero": "002"}],
        refund_links=[refund_link(1, "2", "1")],
    )
    invoicing.credit_notes(spark, folder, f"{folder}/output")
    (note,) = OutputFolder(spark, f"{folder}/output").read(CREDIT_NOTES).collect()
    expected = [
        (str(line_number), code)
        for line_number, code in enumerate([None, *sorted(codes)], 1)
    ]
    assert [line[:2] for line in note.lines] == expected


def test_each_refund_is_credited_or_quarantined(spark, tmp_path):
    next_day = {"fecha_pos": "20240316"}
    folder = write_tables(
        tmp_path / "tables",
        pos_scans=[
            scan(trx="1"),
            scan(trx="1", **next_day),
            *(scan(trx=trx, **REFUND_VALUES) for trx in "2345678"),
            scan(trx="8", codigo="exchanged"),
        ],
        tenders=[
            *(tender(transaccion=n) for n in "12345678"),
            tender(transaccion="1", **next_day),
        ],
        fiscal_numbers=[
            *(
                fiscal_number(nro_transaccion=n, consecutivo_fiscal=n)
                for n in "1234568"
            ),
            fiscal_number(nro_transaccion="1", **next_day),
        ],
        stores=[{"numero": "002"}],
        refund_links=[
            refund_link(9, "2", "1"),
            refund_link(1, "2", "unknown"),
            refund_link(2, "4", "2"),
            refund_link(3, "5", "1", fecha_venta="20240316"),
            refund_link(4, "6", None),
            refund_link(5, "7", "1"),
            refund_link(6, "8", "1"),
        ],
    )
    output = tmp_path / "output"
    for _ in range(2):
        refunds_df = invoicing.credit_notes(spark, folder, str(output))
    assert sorted(row[3:7] for row in refunds_df.collect()) == [
        ("0002", "issued", "FE022", "FE021"),
        ("0003", "no_link", "FE023", None),
        ("0004", "no_original", "FE024", None),
        ("0005", "no_original", "FE025", None),
        ("0006", "no_original", "FE026", None),
        ("0007", "no_number", None, "FE021"),
    ]
    assert OutputFolder(spark, str(output)).read(UNCREDITED_REFUNDS).count() == 5

    (partition_uri,) = (
        max(output.glob("current/credit_notes/*.txt")).read_text().split()
    )
    (file,) = Path(partition_uri.removeprefix("file:")).glob("*.json")
    note = json.loads(file.read_text())
    assert partition_uri.endswith("business_date=20240315")
    assert (note["creditNoteId"], note["originalInvoiceId"]) == ("FE022", "FE021")
    assert (note["reason"], note["payableAmountValue"]) == ("broken", "11900.00")
    assert [list(line.values()) for line in note["lines"]] == [
        ["1", "101", "1.00", "10000.00", "1900.00", "19.00"]
    ]

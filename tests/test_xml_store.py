"""Tests for the XML table, audit log and feed written from CDC, submissions and the backlog."""

from datetime import timedelta
from decimal import Decimal
from xml.etree import ElementTree

from tests.support.compare import run_named_query
from tests.support.faults import stopped
from tests.support.tables import (
    SOLD_AT,
    append_parquet_file,
    change,
    fiscal_number,
    scan,
    submission,
    tender,
    write_tables,
)
from tillbook.functions.keys import document_ticket_key
from tillbook.jobs.xml_store import (
    AUDIT_LOG,
    DOCUMENT_FEED,
    XML_DOCUMENTS,
    read_documents,
)
from tillbook.plans import documents, streams
from tillbook.sources.output import OutputFolder


def test_merges_changes_and_submissions_into_one_table(spark, tmp_path):
    inserted = change(1, op="INSERT")
    deleted = [change(2, id_transaccion=2), change(3, id_transaccion=2, op="DELETE")]
    changes = [inserted, inserted, *deleted]
    inbox = [
        submission(
            1, "XML", id_transaccion=1, estado=7, texto="<New/>", observaciones="again"
        ),
        submission(2, "XML", id_transaccion=2),
        submission(3, "XML", estado=0),
        submission(4, "XML", texto="<"),
    ]
    folder = write_tables(
        tmp_path / "tables", document_changes=changes, document_inbox=inbox
    )
    output = str(tmp_path / "output")
    expected = [
        (1, True, 7, "<New/>", "again", 2, 2),
        (2, False, None, None, None, 1, 1),
        (3, True, 0, "<Invoice/>", None, 1, 1),
    ]
    with stopped(output, at_commit=3, published=True):
        streams.xml_document_store(spark, folder, output)
    append_parquet_file(folder, "document_changes", [inserted])
    assert (
        sorted(streams.xml_document_store(spark, folder, output).collect()) == expected
    )

    append_parquet_file(folder, "document_changes", [change(9, estado=3)])
    expected[0] = (1, True, 3, "<Invoice/>", None, 3, 2)
    assert (
        sorted(streams.xml_document_store(spark, folder, output).collect()) == expected
    )


def test_update_does_not_rewrite_existing_blocks(spark, tmp_path):
    folder = write_tables(
        tmp_path / "tables",
        document_changes=[change(n, id_transaccion=n) for n in range(50)],
        document_inbox=[submission(1, "XML", id_transaccion=7)],
    )
    documents.load_xml_documents(spark, folder, str(tmp_path / "output"))
    (paths,) = (
        OutputFolder(spark, str(tmp_path / "output")).snapshot().folders(XML_DOCUMENTS)
    )
    assert [spark.read.parquet(path).count() for path in paths] == [50, 1]


def test_backlog_rejects_ticket_with_invalid_date(spark, tmp_path):
    invalid_date = {"fecha_pos": "20240230"}
    folder = write_tables(
        tmp_path,
        pos_scans=[scan(**invalid_date)],
        tenders=[tender(**invalid_date)],
        fiscal_numbers=[fiscal_number(**invalid_date)],
        stores=[{"numero": "002"}],
        customer_registry=[{"cedula": "12345678"}],
    )
    (ticket,) = documents.issue_xml_backlog(spark, folder).collect()
    assert ticket.outcome == "invalid"


def test_issue_xml_backlog_is_idempotent(spark, tmp_path):
    # Synthetic product code with characters that XML must escape or does not allow.
    special_code = 'a<b>&"\r\x01\U0001f600'
    codes = [f"{n:02}" for n in range(10)]
    tickets = "123456789"
    serials = zip("133456789", "123455789")
    after_midnight = SOLD_AT + timedelta(hours=10)
    timestamp_overrides = {"4": None, "9": after_midnight}
    folder = write_tables(
        tmp_path / "tables",
        pos_scans=[
            *(
                scan(trx="1", codigo=code, cantidad=1.5)
                for code in [None, *codes, special_code]
            ),
            *(scan(trx=trx) for trx in tickets[1:]),
        ],
        tenders=[
            tender(transaccion=trx, fecha_hora=timestamp_overrides.get(trx, SOLD_AT))
            | ({"numero_cliente": "1"} if trx == "6" else {})
            for trx in tickets
        ],
        fiscal_numbers=[
            fiscal_number(nro_transaccion=trx, consecutivo_fiscal=serial)
            for trx, serial in serials
        ],
        stores=[{"numero": "002"}],
        customer_registry=[{"cedula": "12345678"}],
        document_changes=[change(1, id_transaccion=40, transaccion="8", numero="7")],
    )
    output = str(tmp_path / "output")
    with stopped(output, published=True):
        documents.issue_xml_backlog(spark, folder, output)
    rows = sorted(documents.issue_xml_backlog(spark, folder, output).collect())

    assert len(rows) == len(run_named_query(folder, "uninvoiced_tickets"))
    assert {int(row.trx): row.outcome for row in rows} == {
        1: "issued",
        2: "no_invoice",
        3: "several",
        4: "invalid",
        5: "number_taken",
        7: "number_taken",
        9: "issued",
    }
    assert {row[5:] for row in rows[1:-1]} == {(None,) * 5}
    assert rows[-1][6:] == (
        "FE029",
        Decimal(11900),
        "<Invoice><ID>FE029</ID><IssueDate>2024-03-15</IssueDate><Customer>12345678</Customer>"
        '<TotalAmount currencyID="COP">11900.00</TotalAmount>'
        "<Line><ID>101</ID><Quantity>1.00</Quantity></Line></Invoice>",
        SOLD_AT.replace(hour=0, minute=0),
    )
    assert rows[0].fecha_pos == SOLD_AT
    lines = ElementTree.fromstring(rows[0].xml_texto).findall("Line")
    assert [line.findtext("ID") for line in lines] == [
        "",
        *codes,
        special_code.replace("\x01", ""),
    ]

    snapshot = OutputFolder(spark, output).snapshot()
    ids = [41, 42]
    issued_df = read_documents(snapshot).filter("id_transaccion > 40")
    assert sorted(
        issued_df.select("estado", *document_ticket_key().values()).collect()
    ) == [(1, "20240315", "02", "007", trx) for trx in ("0001", "0009")]
    assert (
        sorted(row.id_transaccion for row in snapshot.read(AUDIT_LOG).collect()) == ids
    )
    assert (
        sorted(int(row.payload) for row in snapshot.read(DOCUMENT_FEED).collect())
        == ids
    )

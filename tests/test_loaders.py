"""Check the JSON and XML loaders against the result of applying submissions sequentially."""

import pytest

from tests.support.compare import assert_same_rows, run_named_query
from tests.support.faults import stopped
from tests.support.tables import append_parquet_file, submission, write_tables
from tillbook.jobs.xml_documents import XML_INBOX
from tillbook.jobs.xml_store import AUDIT_LOG, DOCUMENT_FEED
from tillbook.operators.changes import DOCUMENT_FIELDS
from tillbook.plans import documents, steps
from tillbook.sources.output import OutputFolder


@pytest.fixture(scope="module")
def inbox(spark, messy, messy_rows) -> list[dict]:
    """Return the submissions in arrival order, each with a ``valid`` flag."""
    valid_by_id = dict(
        documents.validate_documents(spark, messy).drop("reasons").collect()
    )
    rows = [
        row | {"valid": valid_by_id[row["envio_id"]]}
        for row in messy_rows["document_inbox"]
    ]
    return sorted(rows, key=lambda row: row["envio_id"])


def test_xml_load_matches_sequential_replay(spark, messy, messy_rows, inbox, tmp_path):
    expected_by_id = {
        row["id_transaccion"]: row
        for row in run_named_query(messy, "current_documents")
    }
    existing_ids = set(expected_by_id)
    last_id = max(row["id_transaccion"] for row in messy_rows["document_changes"])
    receipts, last_writes = [], {}
    for row in (row for row in inbox if row["formato"] == "XML"):
        if not row["valid"]:
            outcome, stored_id = "invalid", None
        elif row["id_transaccion"] is None:
            last_id += 1
            outcome, stored_id = "inserted", last_id
        elif row["id_transaccion"] in existing_ids:
            outcome = "updated"
            stored_id = row["id_transaccion"]
        else:
            outcome, stored_id = "unmatched", None
        notified = outcome == "inserted" or (
            outcome == "updated" and row["estado"] in (1, 7)
        )
        receipt = {
            "envio_id": row["envio_id"],
            "outcome": outcome,
            "stored_id": stored_id,
        }
        receipts.append(receipt | {"notified": notified, "is_final": False})
        if stored_id is not None:
            values = row | {"xml_texto": row["texto"], "prefijo": row["prefijo"][:4]}
            fields = {name: values.get(name) for name in DOCUMENT_FIELDS}
            expected_by_id[stored_id] = {"id_transaccion": stored_id} | fields
            last_writes[stored_id] = receipts[-1]
    for receipt in last_writes.values():
        receipt["is_final"] = True
    assert len({receipt["outcome"] for receipt in receipts}) == 4

    with stopped(tmp_path):
        documents.load_xml_documents(spark, messy, str(tmp_path))
    assert_same_rows(
        documents.load_xml_documents(spark, messy, str(tmp_path)), receipts
    )
    assert_same_rows(
        steps.write_xml_documents(spark, messy, str(tmp_path)),
        list(expected_by_id.values()),
    )

    def read_output_rows(table, *columns: str) -> list[tuple]:
        return sorted(
            OutputFolder(spark, str(tmp_path)).read(table).select(*columns).collect()
        )

    assert read_output_rows(AUDIT_LOG, "seq", "id_transaccion") == [
        (entry["envio_id"], entry["stored_id"])
        for entry in receipts
        if entry["stored_id"]
    ]
    assert read_output_rows(DOCUMENT_FEED, "txn_id", "payload") == [
        (entry["envio_id"], str(entry["stored_id"]))
        for entry in receipts
        if entry["notified"]
    ]
    assert read_output_rows(XML_INBOX.refused, "envio_id") == [
        (entry["envio_id"],) for entry in receipts if not entry["stored_id"]
    ]


@pytest.mark.parametrize(
    ("payload_format", "load", "to_known_id"),
    [
        ("JSON", documents.load_json_documents, ("duplicate_id", None)),
        ("XML", documents.load_xml_documents, ("updated", 1)),
    ],
)
def test_incremental_load_resumes_from_previous_run(
    spark, tmp_path, payload_format, load, to_known_id
):
    folder = write_tables(
        tmp_path / "tables", document_inbox=[submission(5, payload_format)]
    )
    output = str(tmp_path / "output")
    load(spark, folder, output)
    new_submissions = [
        submission(3, payload_format),
        submission(8, payload_format, id_transaccion=1),
    ]
    append_parquet_file(folder, "document_inbox", new_submissions)
    receipts = {row.envio_id: row for row in load(spark, folder, output).collect()}
    assert (receipts[5].stored_id, receipts[3].stored_id) == (1, 2)
    assert (receipts[8].outcome, receipts[8].stored_id) == to_known_id

"""Tests for the invoice batch jobs: reruns, restarts and corrections."""

import gzip
import json
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support.messy import DAYS
from tests.support.tables import (
    append_parquet_file,
    fiscal_number,
    scan,
    tender,
    write_tables,
)
from tillbook.operators.tickets import staged_tickets
from tillbook.plans import invoicing, steps
from tillbook.sources.tables import SchemaMismatch


@pytest.fixture(scope="module")
def issued(spark, messy, tmp_path_factory) -> Path:
    """Return the output folder of one uninterrupted run over the full dataset."""
    folder = tmp_path_factory.mktemp("issued")
    invoicing.issue_invoices(spark, messy, str(folder))
    return folder


def write_sales_tables(folder: Path, *tickets: tuple[str, str, str]) -> str:
    """Write source tables with one valid ticket per (date, store, transaction) tuple."""
    keys = [
        ({"fecha_pos": date, "almacen_pos": store}, trx) for date, store, trx in tickets
    ]
    return write_tables(
        folder,
        pos_scans=[scan(trx=trx, **key) for key, trx in keys],
        tenders=[tender(transaccion=trx, **key) for key, trx in keys],
        fiscal_numbers=[fiscal_number(nro_transaccion=trx, **key) for key, trx in keys],
        stores=[{"numero": "001"}, {"numero": "002"}],
    )


def test_manifest_reader_sees_each_current_ticket_once(spark, tmp_path):
    def read_manifest_tickets() -> list[tuple]:
        folders = (
            max((tmp_path / "output/current/invoices").glob("*.txt"))
            .read_text()
            .split()
        )
        files = [
            file
            for uri in folders
            for file in Path(uri.removeprefix("file:")).glob("*.gz")
        ]
        lines = [
            line
            for file in files
            for line in gzip.decompress(file.read_bytes()).splitlines()
        ]
        return sorted(
            (row["fecha"], row["almacen"], row["trx"]) for row in map(json.loads, lines)
        )

    tickets = [
        (DAYS[0], "01", "0001"),
        (DAYS[0], "02", "0001"),
        (DAYS[0], "02", "0002"),
    ]
    tickets.append((DAYS[1], "02", "0001"))
    folder = write_sales_tables(tmp_path / "all", *tickets)
    output = str(tmp_path / "output")
    for _ in range(2):
        invoicing.issue_invoices(spark, folder, output)
    assert read_manifest_tickets() == tickets

    single_ticket_folder = write_sales_tables(tmp_path / "one", tickets[1])
    invoicing.issue_invoices(
        spark, single_ticket_folder, output, date=DAYS[0], store="02"
    )
    assert read_manifest_tickets() == [tickets[0], tickets[1], tickets[3]]


def test_nested_invoices_overwrite_date_partitions_without_staging(
    spark, tmp_path, monkeypatch
):
    tickets = [
        (DAYS[0], "01", "0001"),
        (DAYS[0], "02", "0001"),
        (DAYS[1], "02", "0001"),
    ]
    output = str(tmp_path / "output")
    monkeypatch.setattr(
        "tillbook.sources.scratch.shared_folder", lambda _: pytest.fail("staged")
    )
    invoicing.nested_invoice_table(
        spark, write_sales_tables(tmp_path / "all", *tickets), output
    )

    unknown_store_folder = write_sales_tables(tmp_path / "one", (DAYS[0], "03", "0001"))
    invoices_df = invoicing.nested_invoice_table(spark, unknown_store_folder, output)
    assert invoices_df.select("fecha", "almacen", "trx").collect() == tickets[2:]


def test_json_write_does_not_stage_nested_lines_column(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillbook.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    folder = write_sales_tables(tmp_path / "tables", (DAYS[0], "01", "0001"))
    (stored_row,) = steps.write_json_documents(spark, folder).collect()
    files = list(tmp_path.glob("staged-*/*.parquet"))
    assert files and not any("lines" in pq.read_schema(file).names for file in files)
    assert (
        stored_row.json_texto
        == invoicing.invoice_json(spark, folder).first().json_texto
    )


@pytest.mark.parametrize("sieved", [0, 1])
def test_rebuild_scans_source_feeds_once(spark, tmp_path, monkeypatch, sieved):
    def spy_staged_tickets(sales, rules):
        captured_feeds.extend(sales.feeds)
        return staged_tickets(sales, rules)

    captured_feeds = []
    folder = write_sales_tables(
        tmp_path / "tables", *(("20240315", "02", trx) for trx in "123")
    )
    append_parquet_file(
        folder,
        "pos_scans",
        [scan(trx="2", codigo="7", fecha_carga=datetime(2024, 3, 20))],
    )
    monkeypatch.setattr("tillbook.jobs.late.staged_tickets", spy_staged_tickets)
    monkeypatch.setattr("tillbook.jobs.late.MAX_TICKETS_IN_SIEVE", sieved)
    (invoice,) = invoicing.merge_late_rows(
        spark, folder, str(tmp_path / "output")
    ).collect()
    assert (invoice.trx, invoice.line_count) == ("0002", 2)
    assert [feed.count() for feed in captured_feeds] == [2, 1, 1]
    assert not any(
        folder in file for feed in captured_feeds for file in feed.inputFiles()
    )


@pytest.mark.parametrize("job", [invoicing.land_pos_history, invoicing.issue_invoices])
def test_schema_mismatch_fails_before_writing(spark, tmp_path, job):
    folder = write_tables(tmp_path / "tables")
    (file,) = Path(folder, "tenders.parquet").iterdir()
    table = pq.read_table(file).drop_columns("cuotas")
    pq.write_table(table.set_column(5, "valor", table["valor"].cast("double")), file)
    with pytest.raises(
        SchemaMismatch, match="tenders: valor .* double; cuotas .* missing"
    ):
        job(spark, folder, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()

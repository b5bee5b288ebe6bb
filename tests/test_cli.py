"""Tests for the command-line interface."""

from datetime import datetime

import pytest
from tests.support.tables import scan, write_tables
from tillbook.cli import build_parser, discover_commands, main


def test_every_command_has_help_text():
    assert all(plan.__doc__ for plan in discover_commands().values())
    assert "issue-invoices" in build_parser().format_help()


def test_options_are_parsed_using_parameter_types():
    parse = build_parser().parse_args
    assert parse(["top-discounted-products", "in", "--top", "3"]).top == 3
    args = parse(["documents-as-of", "in", "--moment", "2024-01-31"])
    assert args.moment == datetime(2024, 1, 31)
    assert parse(["find-invoices", "in", "--store", "01"]).store == "01"


def test_loads_connection_settings_from_properties_file(tmp_path):
    # Dummy credentials.
    (file := tmp_path / "tills.properties").write_text(
        "# a=b\n\nuser = clerk\npassword=x=y\n"
    )
    args = build_parser().parse_args(["find-invoices", "in", "--settings", str(file)])
    assert args.settings == {"user": "clerk", "password": "x=y"}


def test_write_job_requires_output_path():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["issue-invoices", "in"])


def test_options_override_business_rules(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", pos_scans=[scan()])
    output = str(tmp_path / "saved")
    main(
        [
            "tax-by-rate",
            folder,
            "--bag-code",
            "101",
            "--change-tenders",
            "9",
            "--save",
            output,
        ]
    )
    (row,) = spark.read.parquet(output).collect()
    assert (row.taxable_amount, row.tax_amount) == (0, 10000)

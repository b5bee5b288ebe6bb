"""Check that JSON, nested tables, single-ticket lookups and SQL return the same invoices."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_dicts, ticket_of
from tillbook.functions.keys import TICKET_KEY
from tillbook.plans import invoicing, steps
from tillbook.routines import register_sql

# For each invoice block: its path in the document and its column-to-JSON-key mapping.
TAX_KEYS = {
    "taxable_amount": "taxableAmountValue",
    "tax_amount": "taxAmountValue",
    "tax_percent": "taxPercent",
    "tax_scheme_id": "taxSchemeId",
    "unit_count": "baseUnitMeasureValue",
    "per_unit_amount": "perUnitAmoutValue",
}
BLOCKS = {
    "invoice_lines": (
        ("lines",),
        {
            "line_id": "lineId",
            "codigo": "idStandardItemIdentificationValue",
            "description": "lineItemDescription",
            "quantity": "invoicedQuantityValue",
            "line_amount": "lineExtensionAmountInvoiceLineValue",
            "tax_amount": "taxAmountTaxTotalInvoiceLineValue",
            "price_amount": "priceAmountValue",
            "subtotal": "subtotal",
            "mandate_subtotal_with_tax": "mndtSubtotalConImpuesto",
            "alternative_price": "priceAmountAlertnativeConditionPriceValue",
        },
    ),
    "line_taxes": (("lines", "taxes"), TAX_KEYS),
    "line_discounts": (
        ("lines", "allowanceCharges"),
        {"amount": "amountValue", "percent": "multiplierFactorNumeric"},
    ),
    "tax_entries": (("totalTaxes",), {key: key for key in TAX_KEYS.values()}),
    "payment_entries": (
        ("payments",),
        {
            "payment_no": "paymentMeansId",
            "payment_code": "paymentMeansCode",
            "payment_name": "paymentID",
        },
    ),
    "document_allowances": (
        ("allowanceCharge",),
        {
            "amount": "amountValue",
            "base": "baseAmountValue",
            "percent": "multiplierFactorNumeric",
        },
    ),
}


@pytest.fixture(scope="module")
def documents(spark, messy) -> dict[tuple, list[dict]]:
    json_rows = collect_dicts(invoicing.invoice_json(spark, messy))
    return {
        ticket_of(row): json.loads(row["json_texto"], parse_float=Decimal)
        for row in json_rows
    }


def drop_null_fields(value):
    if isinstance(value, list):
        return [drop_null_fields(item) for item in value]
    if isinstance(value, dict):
        return {
            key: drop_null_fields(item)
            for key, item in value.items()
            if item is not None
        }
    return value


def extract_invoice_body(row: dict) -> dict:
    return drop_null_fields(
        {key: value for key, value in row.items() if key not in TICKET_KEY}
    )


def test_nested_rows_match_json(spark, messy, documents):
    nested = defaultdict(list)
    for row in collect_dicts(invoicing.build_invoices(spark, messy)):
        nested[ticket_of(row)].append(extract_invoice_body(row))
    assert nested == documents


def test_nested_lines_match_json(spark, messy, documents):
    lines = [
        row
        for row in collect_dicts(steps.nest_lines(spark, messy))
        if ticket_of(row) in documents
    ]
    json_lines = [
        line for invoices in documents.values() for line in invoices[0].get("lines", [])
    ]
    assert_same_rows([extract_invoice_body(line) for line in lines], json_lines)


@pytest.mark.parametrize("till", ["1", "0001"])
def test_single_ticket_lookup_matches_batch_output(spark, messy, documents, till):
    ticket = max(
        (key for key in documents if key[2] == "001"),
        key=lambda key: len(documents[key]),
    )
    rows = collect_dicts(
        invoicing.find_invoices(spark, messy, *ticket[:2], till, ticket[3].lstrip("0"))
    )
    assert [
        json.loads(row["document"], parse_float=Decimal) for row in rows
    ] == documents[ticket]


def test_omitted_key_filters_match_all_values(spark, messy, documents):
    rows = collect_dicts(invoicing.find_invoices(spark, messy, store="02"))
    assert {ticket_of(row) for row in rows} == {
        key for key in documents if key[1] == "02"
    }
    assert invoicing.find_invoices(spark, messy, store="2").isEmpty()


def test_example_ticket(spark, sample):
    (row,) = collect_dicts(invoicing.invoice_for_ticket(spark, sample))
    document = json.loads(row["document"])
    assert ticket_of(row) == ("20230209", "01", "001", "0011")
    assert document["payableAmountValue"] == str(row["payable_amount"])
    assert document["lineCountNumeric"] == len(document["lines"]) == row["line_count"]


def test_sql_routines(spark, messy, documents):
    def run_sql(sql: str, *arguments) -> list[tuple]:
        return sorted(map(tuple, spark.sql(sql, args=list(arguments)).collect()))

    register_sql(spark, messy)
    register_sql(spark, messy)
    assert run_sql("FROM payment_code(?)", "11") == [("10", "Efectivo")]
    assert run_sql("FROM payment_code(?)", "17") == []
    assert run_sql("FROM payment_code(?)", None) == [("ZZZ", "Otro")] * 2
    assert run_sql("FROM eligibility(?)", "777") == [("777", True, "777: APTO F.E.")]
    assert run_sql("FROM eligibility(?)", None) == [(None, False, None)]
    # Synthetic SQL injection attempt.
    assert run_sql("SELECT eligible FROM eligibility(?)", "x' OR '1'='1") == [(False,)]

    ticket = min(documents)
    rows = run_sql("SELECT document FROM invoice(?, ?, ?, ?)", *ticket)
    parsed = [json.loads(payload, parse_float=Decimal) for (payload,) in rows]
    assert_same_rows(parsed, documents[ticket])
    expected_count = sum(
        len(invoices) for key, invoices in documents.items() if key[1] == "02"
    )
    assert run_sql("SELECT count(*) FROM invoice(store => ?)", "02") == [
        (expected_count,)
    ]

"""Tests for JDBC reads, using a Derby database embedded in the Spark JVM."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.tables import write_tables
from tillbook.functions.keys import TICKET_KEY
from tillbook.operators.refunds import get_linked_sales
from tillbook.operators.requests import process_invoice_requests
from tillbook.plans import invoicing
from tillbook.plans.reports import remote_tender_totals
from tillbook.sources.schemas import FEEDS
from tillbook.sources.tables import PointOfSale, read_table

JDBC_URL = "jdbc:derby:memory:tills"


def write_jdbc_table(df: DataFrame, table: str) -> None:
    java = df.sparkSession._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    df.write.jdbc(f"{JDBC_URL};create=true", f"loaded_{table}")
    columns = ", ".join(
        (
            f'CAST("{name}" AS VARCHAR(99)) AS {name}'
            if dtype == "string"
            else f'"{name}" AS {name}'
        )
        for name, dtype in df.dtypes
    )
    connection = java.sql.DriverManager.getConnection(JDBC_URL)
    view_ddl = f"CREATE VIEW {table} AS SELECT {columns} FROM loaded_{table}"
    connection.createStatement().execute(view_ddl)
    connection.close()


@pytest.fixture(scope="module")
def tenders(spark, messy):
    """Load tenders into the database and return them. Some store codes have a trailing space."""
    df = read_table(spark, messy, "tenders")
    df = df.union(
        df.filter("almacen_pos = '02'").withColumn("almacen_pos", F.lit("01 "))
    )
    write_jdbc_table(df, "pagos")
    return df


@pytest.fixture(scope="module")
def products(spark, messy, messy_rows, tmp_path_factory) -> str:
    """Load sales into the database and return a folder with only products and refund links."""
    for table in (*FEEDS, "stores", "tender_types"):
        write_jdbc_table(read_table(spark, messy, table), table)
    local_tables = {name: messy_rows[name] for name in ("products", "refund_links")}
    return write_tables(tmp_path_factory.mktemp("products"), **local_tables)


def test_jdbc_and_file_sources_return_the_same_invoices(spark, messy, products):
    jdbc_responses_df = invoicing.answer_invoice_requests(spark, products, url=JDBC_URL)
    requests_df = get_linked_sales(read_table(spark, messy, "refund_links"))
    file_responses_df = process_invoice_requests(
        requests_df, PointOfSale.read(spark, messy)
    )
    assert_same_rows(
        jdbc_responses_df,
        collect_dicts(file_responses_df.select(jdbc_responses_df.columns)),
    )

    ticket = (
        file_responses_df.filter("outcome = 'answered'").select(*TICKET_KEY).first()
    )
    jdbc_invoices_df = invoicing.find_invoices(spark, products, *ticket, url=JDBC_URL)
    assert_same_rows(
        jdbc_invoices_df, collect_dicts(invoicing.find_invoices(spark, messy, *ticket))
    )

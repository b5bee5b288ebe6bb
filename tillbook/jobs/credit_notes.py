"""Writes credit notes as JSON Lines, partitioned by business date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TICKET_KEY
from tillbook.jobs.listings import publish_listing
from tillbook.operators.refunds import (
    ISSUED,
    build_credit_note_documents,
    compute_refund_statuses,
)
from tillbook.sources.output import OutputFolder, Table
from tillbook.sources.partitions import BY_BUSINESS_DATE, BY_BUSINESS_MONTH
from tillbook.sources.scratch import staged
from tillbook.sources.tables import PointOfSale

CREDIT_NOTES = Table(
    "credit_notes",
    BY_BUSINESS_DATE,
    sort_by=TICKET_KEY,
    format="json",
    options={"ignoreNullFields": "true"},
)
UNCREDITED_REFUNDS = Table("uncredited_refunds", BY_BUSINESS_MONTH)


def issue_credit_notes(
    sales: PointOfSale,
    links: DataFrame,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write credit notes and uncredited refunds, overwriting the dates present in the feeds.

    Returns the result of ``compute_refund_statuses``.
    """
    statuses = staged(compute_refund_statuses(sales, links, rules))
    days = sales.days()
    with output.commit() as commit:
        commit.merge(
            CREDIT_NOTES, build_credit_note_documents(statuses, sales, rules), days
        )
        commit.merge(
            UNCREDITED_REFUNDS, statuses.filter(F.col("status") != ISSUED), days
        )
    publish_listing(output, CREDIT_NOTES)
    return statuses

"""Applies submitted XML documents to their table, along with log entries and notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.payloads import XML
from tillbook.jobs.inbox import SUBMISSION_ID, Inbox, with_new_ids
from tillbook.jobs.xml_store import (
    SUBMISSION,
    read_current_versions,
    initialize_store,
    record_writes,
)
from tillbook.operators import changes
from tillbook.operators.changes import DOCUMENT_FIELDS, DOCUMENT_ID, INSERT, UPDATE
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.validation import cut_to_widths
from tillbook.sources.output import OutputFolder
from tillbook.sources.scratch import staged

XML_INBOX = Inbox(XML)


def load_xml_documents(
    submissions: DataFrame,
    history: DataFrame,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert submissions without a document ID, update those with one, and return all receipts.

    The table is initialized from the change feed ``history``, whose IDs are never reused. The
    table, log and notifications are published in a single commit.
    """
    with output.commit() as commit:
        last_id = initialize_store(commit, history)
        pending = XML_INBOX.undecided(commit, submissions)
        is_valid = F.col("valid")
        has_id = F.col(DOCUMENT_ID).isNotNull()

        updates = pending.filter(is_valid & has_id)
        joined = staged(
            join_lookup(updates, read_current_versions(commit, updates), [DOCUMENT_ID])
        )
        is_matched = F.col("held_revision").isNotNull()
        inserts = with_new_ids(pending.filter(is_valid & ~has_id), last_id)
        op = F.when(is_matched, UPDATE).otherwise(INSERT)
        writes = staged(
            _to_change_records(union_tables([joined.filter(is_matched), inserts]), op)
        )
        unmatched = joined.filter(~is_matched).select(pending.columns)
        rejected = pending.filter(~is_valid).unionByName(
            unmatched.withColumn("reasons", F.array(F.lit("unmatched")))
        )

        record_writes(commit, writes, SUBMISSION, rules)
        commit.append(XML_INBOX.refused, rejected.drop("valid"))
        commit.append(XML_INBOX.receipts, _build_receipts(writes, rejected, rules))
    return output.read(XML_INBOX.receipts)


def _to_change_records(submissions: DataFrame, op: Column) -> DataFrame:
    """Convert submissions to the change feed schema, with one transaction per submission."""
    conformed = cut_to_widths(submissions).withColumns(
        {"xml_texto": F.col("texto"), "estado": F.col("estado").cast("smallint")}
    )
    return conformed.select(
        F.col(SUBMISSION_ID).alias("seq"),
        op.alias("op"),
        F.col(SUBMISSION_ID).alias("txn_id"),
        F.localtimestamp().alias("txn_ts"),
        DOCUMENT_ID,
        *DOCUMENT_FIELDS,
        "held_seq",
        "held_revision",
    )


def _build_receipts(writes: DataFrame, rejected: DataFrame, rules: Rules) -> DataFrame:
    latest_writes = writes.groupBy(DOCUMENT_ID).agg(F.max("seq").alias("last_seq"))
    applied = join_lookup(writes, latest_writes, [DOCUMENT_ID]).select(
        F.col("seq").alias(SUBMISSION_ID),
        F.when(F.col("op") == INSERT, "inserted").otherwise("updated").alias("outcome"),
        F.col(DOCUMENT_ID).alias("stored_id"),
        changes.should_notify(rules).alias("notified"),
        (F.col("seq") == F.col("last_seq")).alias("is_final"),
    )
    outcome = F.when(F.col("valid"), "unmatched").otherwise("invalid").alias("outcome")
    return union_tables([applied, rejected.select(SUBMISSION_ID, outcome)]).fillna(
        False
    )

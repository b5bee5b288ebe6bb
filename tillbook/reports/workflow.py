"""Reports on XML invoice status transitions and time to acceptance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import (
    to_business_date,
    to_business_month,
    seconds_between,
)
from tillbook.functions.money import zero_if_null, ratio
from tillbook.functions.records import is_true
from tillbook.operators.changes import DELETE, DOCUMENT_ID, order_changes_by_document
from tillbook.operators.joins import join_lookup
from tillbook.operators.ordering import OrderedGroups
from tillbook.sources.scratch import checkpoint

ACCEPTANCE_DEADLINE_SECONDS = 48 * 60 * 60


def compute_status_transition_times(changes: DataFrame) -> DataFrame:
    """Compute the frequency and duration of each status transition per store."""
    prev = F.col("before")
    is_transition = (
        (prev["estado"] != F.col("estado"))
        & (prev["op"] != DELETE)
        & (F.col("op") != DELETE)
    )
    seconds = F.greatest(seconds_between(prev["txn_ts"], F.col("txn_ts")), F.lit(0))
    total_outgoing = F.sum("moves").over(
        Window.partitionBy("tienda_pos", "from_status")
    )
    return (
        order_changes_by_document(changes, "op", "estado", "txn_ts", "tienda_pos")
        .previous("before", "op", "estado", "txn_ts")
        .rows()
        .filter(is_transition)
        .groupBy(
            "tienda_pos",
            prev["estado"].alias("from_status"),
            F.col("estado").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(DOCUMENT_ID).alias("documents"),
            ratio(F.sum(seconds), F.count("*")).alias("mean_seconds"),
            F.max(seconds).cast("double").alias("max_seconds"),
        )
        .withColumn("share", ratio(F.col("moves"), total_outgoing))
    )


def compute_daily_status_backlog(changes: DataFrame) -> DataFrame:
    """Count the documents in each status at the end of each day, per store.

    Each state change emits +1 for the new state and -1 for the previous one, and the backlog is
    the running sum of these deltas. This avoids exploding a document into one row for each day
    it is unchanged, and limits every window partition to one row per day.
    """
    day = F.col("txn_ts").cast("date")
    document_window = Window.partitionBy(DOCUMENT_ID).orderBy("day")
    daily_states = (
        changes.groupBy(DOCUMENT_ID, day.alias("day"))
        .agg(F.max(F.struct("seq", "op", "tienda_pos", "estado")).alias("state"))
        .withColumn("state", F.max("state").over(document_window))
        .withColumn("left_state", F.lag("state").over(document_window))
    )
    deltas = F.array(
        F.col("state").withField("step", F.lit(1)),
        F.col("left_state").withField("step", F.lit(-1)),
    )
    status_window = Window.partitionBy("tienda_pos", "estado").orderBy("day")
    last_day = changes.agg(F.max(day)).scalar()
    return (
        daily_states.select("day", F.inline(deltas))
        .filter(F.col("op") != DELETE)
        .groupBy("tienda_pos", "estado", "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("documents", F.sum("step").over(status_window))
        .withColumn("until", F.date_sub(F.lead("day").over(status_window), 1))
        .filter(F.col("documents") > 0)
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .select("day", "tienda_pos", "estado", "documents")
    )


def build_acceptance_delay_report(
    changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact median, p95 and maximum time to acceptance per store and month.

    Percentiles come from a cumulative count over the distinct delays, so no group is collected.
    """
    group_keys = ["tienda_pos", "month"]
    is_acceptance = (F.col("estado") == rules.accepted_status) & (F.col("op") != DELETE)
    documents = changes.groupBy(DOCUMENT_ID).agg(
        F.min_by("tienda_pos", "seq").alias("tienda_pos"),
        F.min_by("fecha_pos", "seq").alias("sold_at"),
        F.min_by("txn_ts", F.when(is_acceptance, F.col("seq"))).alias("accepted_at"),
    )
    delay_counts = checkpoint(
        documents.groupBy(
            "tienda_pos",
            to_business_month(to_business_date(F.col("sold_at"))).alias("month"),
            F.floor(seconds_between(F.col("sold_at"), F.col("accepted_at")))
            .cast("bigint")
            .alias("delay"),
        ).count()
    )
    delay = F.col("delay")

    def document_count_if(condition: Column) -> Column:
        return zero_if_null(F.when(condition, F.col("count")))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("accepted") * percent, delay)
        )

    group_totals = delay_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("documents"),
        F.sum(document_count_if(delay.isNotNull())).alias("accepted"),
        F.sum(document_count_if(delay > ACCEPTANCE_DEADLINE_SECONDS)).alias("overdue"),
    )
    cumulative_counts = OrderedGroups.of(
        delay_counts, group_keys, ["delay"]
    ).running_sum("so_far", document_count_if(delay.isNotNull()))
    return (
        join_lookup(cumulative_counts.rows(), group_totals, group_keys, "inner")
        .groupBy(*group_totals.columns)
        .agg(
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def summarise_rejection_causes(
    changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rejections, affected documents and documents accepted later, per rejection cause.

    Only transitions into the rejected status count, not updates to an already rejected document.
    """
    upserts = changes.filter(F.col("op") != DELETE)
    is_rejected = (F.col("op") != DELETE) & (F.col("estado") == rules.rejected_status)
    cause = F.when(is_rejected, F.nullif(F.trim("observaciones"), F.lit("")))
    last_acceptances = (
        upserts.filter(F.col("estado") == rules.accepted_status)
        .groupBy(DOCUMENT_ID)
        .agg(F.max("seq").alias("accepted_seq"))
    )
    rejections = (
        order_changes_by_document(
            changes, is_rejected.alias("rejected"), cause.alias("cause")
        )
        .previous("before", "rejected")
        .rows()
        .filter(F.col("rejected") & ~is_true(F.col("before.rejected")))
        .groupBy(DOCUMENT_ID, "cause")
        .agg(F.count("*").alias("rejections"), F.max("seq").alias("rejected_seq"))
    )
    return (
        join_lookup(rejections, last_acceptances, [DOCUMENT_ID])
        .groupBy("cause")
        .agg(
            F.sum("rejections").alias("rejections"),
            F.count("*").alias("documents"),
            F.count_if(F.col("accepted_seq") > F.col("rejected_seq")).alias(
                "accepted_later"
            ),
        )
    )

"""Streaming sessionisation of till activity from the tender feed.

Two tenders in the same fixed 30-minute slot cannot be more than 30 minutes apart, so they belong
to the same session. Tenders are therefore pre-aggregated by slot, which limits the sort to 48 rows
per till per day regardless of volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import floor_to_minutes, add_minutes
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import EXACT_TOTAL_TYPE, total
from tillbook.operators.joins import join_lookup
from tillbook.sources.output import Commit, OutputFolder, Table
from tillbook.sources.partitions import partition_by_day
from tillbook.streaming.runner import kept, start

GAP_MINUTES = 30

TILL_KEY = ("almacen", "terminal")
SESSION_KEY = (*TILL_KEY, "session_start")

TICKET_SLOTS = Table("ticket_slots", partition_by_day("slot"))
TILL_SESSIONS = Table("till_sessions", partition_by_day("session_start"))
# Maps each day to the start dates of the sessions that overlap it.
SESSION_DAYS = Table("session_days", combine=lambda df: df.distinct())


def aggregate_ticket_slots(tenders: DataFrame) -> DataFrame:
    """Aggregate tenders by ticket and time slot, excluding those without a timestamp."""
    return (
        tenders.filter(F.col("fecha_hora").isNotNull())
        .groupBy(
            *TICKET_KEY,
            floor_to_minutes(F.col("fecha_hora"), GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min("fecha_hora").alias("first"),
            F.max("fecha_hora").alias("last"),
            F.count("*").alias("tender_count"),
            F.sum("valor").alias("amount"),
        )
    )


def build_till_sessions(slots: DataFrame) -> DataFrame:
    """Group ``aggregate_ticket_slots`` rows into sessions, splitting on gaps over ``GAP_MINUTES``."""
    till_window = Window.partitionBy(*TILL_KEY).orderBy("slot")
    is_same_session = F.col("first") <= add_minutes(
        F.lag("last").over(till_window), GAP_MINUTES
    )
    session_starts = (
        slots.groupBy(*TILL_KEY, "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opened", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(
            *TILL_KEY, "slot", F.max("opened").over(till_window).alias("session_start")
        )
    )
    return (
        join_lookup(slots, session_starts, [*TILL_KEY, "slot"], "inner")
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("last").alias("last_sale"),
            F.sum("tender_count").alias("tender_count"),
            F.count_distinct("fecha", "trx").alias("tickets"),
            total("amount", EXACT_TOTAL_TYPE).alias("amount"),
        )
    )


def start_till_sessions(
    tenders: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``till_sessions`` table, recomputing only the tills and days each batch affects."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        with kept(aggregate_ticket_slots(batch)) as slots:
            commit.append(TICKET_SLOTS, slots)
            if commit.has(TILL_SESSIONS):
                _recompute_sessions(slots, commit)
            else:
                with kept(build_till_sessions(slots)) as sessions:
                    commit.replace(TILL_SESSIONS, sessions)
                    _record_session_days(sessions, commit)

    tender_events = tenders.select(*TICKET_KEY, "fecha_hora", "valor")
    return start(TILL_SESSIONS.name, tender_events, output, process_batch, every)


def _recompute_sessions(slots: DataFrame, commit: Commit) -> None:
    """Recompute and replace the sessions that overlap any (till, day) affected by ``slots``."""
    join_keys = [*TILL_KEY, "day"]
    session_bounds = F.col("session_start"), F.col("last_sale")
    padded_bounds = add_minutes(F.col("first"), -GAP_MINUTES), add_minutes(
        F.col("last"), GAP_MINUTES
    )
    affected_days = _explode_days(slots, *padded_bounds).select(*join_keys).distinct()

    def filter_affected(sessions: DataFrame) -> DataFrame:
        return (
            _explode_days(sessions, *session_bounds)
            .join(affected_days, join_keys, "left_semi")
            .drop("day")
            .distinct()
        )

    start_dates = commit.read(SESSION_DAYS).join(affected_days, "day", "left_semi")
    stale_sessions = filter_affected(
        commit.read(TILL_SESSIONS, TILL_SESSIONS.partitions_of(start_dates))
    )
    with kept(
        _explode_days(stale_sessions, *session_bounds)
        .select(*join_keys)
        .union(affected_days)
        .distinct()
    ) as days:
        partitions = TICKET_SLOTS.partitions_of(days.withColumnRenamed("day", "slot"))
        stored_slots = commit.read(TICKET_SLOTS, partitions).withColumn(
            "day", F.col("slot").cast("date")
        )
        candidate_slots = join_lookup(stored_slots, days, join_keys, "left_semi")
        with kept(
            filter_affected(build_till_sessions(candidate_slots))
        ) as updated_sessions:
            commit.merge(
                TILL_SESSIONS,
                updated_sessions,
                replacing=stale_sessions.select(*SESSION_KEY),
            )
            _record_session_days(updated_sessions, commit)


def _record_session_days(sessions: DataFrame, commit: Commit) -> None:
    days = _explode_days(sessions, F.col("session_start"), F.col("last_sale"))
    commit.append(SESSION_DAYS, days.select("day", F.col("session_start").cast("date")))


def _explode_days(df: DataFrame, start_time: Column, end_time: Column) -> DataFrame:
    return df.withColumn(
        "day", F.explode(F.sequence(start_time.cast("date"), end_time.cast("date")))
    )

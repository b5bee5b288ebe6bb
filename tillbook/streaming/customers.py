"""Streaming eligibility checks and heavy-hitter detection for customers on the tender feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TICKET_KEY
from tillbook.operators.joins import union_tables
from tillbook.operators.lookups import customer_eligibility
from tillbook.operators.sketches import build_frequent_items_summary
from tillbook.operators.tenders import identified_tenders
from tillbook.sources.output import Commit, OutputFolder, Table
from tillbook.sources.partitions import BY_BUSINESS_DATE
from tillbook.streaming.runner import kept, start

# A customer number is suspicious if it appears on at least 1 in 200 identified tenders. With 2,000
# counters, the maximum undercount is less than a tenth of that threshold.
HEAVY_HITTER_ONE_IN = 200
MAX_COUNTERS = 2000

ELIGIBILITY_ANSWERS = Table("eligibility_answers", BY_BUSINESS_DATE)
CUSTOMER_COUNTERS = Table("customer_counters")
_TENDER_COUNT_KEY = f"{CUSTOMER_COUNTERS.name}.total"


def start_customer_eligibility(
    tenders: DataFrame,
    registry: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Check eligibility once per ticket and customer against the output of ``merge_registries``."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        with kept(batch.distinct()) as requests:
            # Filter the registry first to avoid shuffling all of it for a small batch.
            filtered_registry = registry.join(
                requests.select("document").distinct(), "document", "semi"
            )
            new_requests = commit.unseen(
                ELIGIBILITY_ANSWERS, requests, requests.columns
            )
            results = customer_eligibility(new_requests, filtered_registry)
            commit.append(ELIGIBILITY_ANSWERS, results.drop("registry"))

    request_stream = identified_tenders(tenders, rules).select(
        *TICKET_KEY, F.col("customer").alias("document")
    )
    return start(ELIGIBILITY_ANSWERS.name, request_stream, output, process_batch, every)


def start_heavy_customers(
    tenders: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Track the most frequent customer numbers in a fixed-size frequent-items summary."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        with kept(batch) as uses:
            commit.notes[_TENDER_COUNT_KEY] = (
                commit.notes.get(_TENDER_COUNT_KEY, 0) + uses.count()
            )
            previous = (
                [commit.read(CUSTOMER_COUNTERS)]
                if commit.has(CUSTOMER_COUNTERS)
                else []
            )
            commit.replace(
                CUSTOMER_COUNTERS,
                build_frequent_items_summary(
                    union_tables([uses, *previous]), MAX_COUNTERS
                ),
            )

    customer_uses = identified_tenders(tenders, rules).select(
        "customer", F.lit(1).alias("uses")
    )
    return start(CUSTOMER_COUNTERS.name, customer_uses, output, process_batch, every)


def read_heavy_customers(output: OutputFolder) -> DataFrame:
    """Return customers whose count plus the maximum undercount meets the heavy-hitter threshold."""
    snapshot = output.snapshot()
    tender_count = snapshot.notes[_TENDER_COUNT_KEY]
    upper_bound = F.col("uses") + tender_count // (MAX_COUNTERS + 1)
    return (
        snapshot.read(CUSTOMER_COUNTERS)
        .filter(upper_bound * HEAVY_HITTER_ONE_IN >= tender_count)
        .withColumn("total", F.lit(tender_count).cast("bigint"))
    )

"""Corpus pipeline: clean, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
Its result is written to Parquet and read by the next stage.

Stages share executors, so Arrow buffers allocated by one stage stay in memory during the next.
Stages therefore set a small Arrow batch size unless the session already configures one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import (
    compute_capped_weights,
    schedule_sources,
    filter_selected_rows,
)
from tillbook.llm.quality import clean_documents
from tillbook.llm.queries import read_corpus_table, token_checksums
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.sources.files import Folder
from tillbook.sources.scratch import new_scratch_path, staged, staging_scope

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null or empty documents.

    Recomputes ``n_chars``. Text is never truncated for evaluation, values exactly at a threshold
    pass, and duplicate rows are retained. Empty input returns no rows. Other columns are preserved
    regardless of their names or null values.
    """
    _set_default_batch_size(spark)
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each near-duplicate cluster.

    Exact duplicates form a cluster, and all null and empty texts share a single cluster. Text is
    hashed without truncation, and ties are broken by row hash. Empty input returns no rows. All
    columns are preserved regardless of their names or null values.
    """
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir``.

    Null or empty text never matches, text is searched without truncation, and duplicate rows are
    kept or dropped together. Empty input returns no rows. All columns are preserved regardless of
    their names or null values.
    """
    _set_default_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample each dominant source to 15% of the mixture and interleave the sources.

    Weights come from ``compute_capped_weights``. Other sources are kept in full, however small,
    and null is treated as its own source. Null or empty text uses no quota, long text is never
    truncated, and duplicate rows are kept or dropped together. Empty input returns no rows. All
    columns are preserved regardless of their names or null values.

    Token files are sorted by ID, so the interleaved order is saved to ``<output>/schedule``. That
    table holds each selected row's ``doc_id``, ``slot`` and ``start`` (character offset within its
    source). Sort by ``slot`` and ``start`` to reconstruct the mixture. ``output`` defaults to a
    new directory on shared storage.
    """
    folder = Folder(spark, output or new_scratch_path(spark, "mixture"))
    if folder.exists("documents"):
        raise FileExistsError(f"{output} already holds the token files of another run")
    schedule = staged(schedule_sources(docs, compute_capped_weights(docs)))
    selected = schedule.filter("selected")
    selected.select("doc_id", "slot", "start").write.parquet(folder.path("schedule"))
    return filter_selected_rows(docs, schedule)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files and return each row's location and checksum.

    Null or empty text encodes to just the end token ID, and text is never truncated. Duplicate
    rows are all written, and null IDs sort first. Empty input returns no rows. Other columns are
    ignored regardless of their names. ``output`` defaults to a new directory on shared storage.
    """
    _set_default_batch_size(spark)
    return token_checksums(docs, output)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and write token files to ``output``.

    The mixing ``schedule`` is written to the same directory. Intermediate tables are deleted at
    the end of the run.
    """
    *filter_stages, (_, mix), (_, encode) = STAGES
    output = output or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, sf_dir, "documents")
    with staging_scope(spark):
        for _, stage in filter_stages:
            docs = staged(stage(spark, docs, sf_dir))
        docs = staged(mix(spark, docs, sf_dir, output))
        checksums = encode(spark, docs, sf_dir, output)
    return staged(checksums)

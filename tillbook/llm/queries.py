"""Queries that run each operator in this package on Parquet tables, with production settings.

The input directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``. When an operator's output is large, its query returns counts and digests
instead, which are easy to compare.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.batches import chunks
from tillbook.llm.chat import PART_CHARS, format_conversations, parse_conversations
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.extraction import extract_main_text
from tillbook.llm.filter_audit import audit_filter_orders, evaluate_standard_filters
from tillbook.llm.lattice import Lattice
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.mixing import compute_capped_weights, schedule_sources
from tillbook.llm.packing import split_documents, pack_pieces
from tillbook.llm.quality import assess_quality
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.search import rank_documents
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillbook.sources.scratch import new_scratch_path, staged

END_OF_DOCUMENT = 2
END_OF_PACKED_DOCUMENT = 0
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
_CHAT_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read ``<corpus_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and report the closest item for each."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    return flag_contaminated(
        documents, read_corpus_table(spark, corpus_dir, "benchmark")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's links."""
    return classify_urls(read_corpus_table(spark, corpus_dir, "pages"), URL_RULES)


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, line-cleaning statistics and keep flag."""
    return assess_quality(read_corpus_table(spark, corpus_dir, "documents")).drop(
        "clean_text"
    )


def token_stream(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents as token files and return their ``token_checksums``."""
    return token_checksums(read_corpus_table(spark, corpus_dir, "documents"))


def token_checksums(documents: DataFrame, output_path: str | None = None) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and CRC-32.

    If ``output_path`` is omitted, the files go to a new scratch directory on shared storage.
    """
    spark = documents.sparkSession
    output_path = output_path or new_scratch_path(spark, "tokens")
    write_token_files(documents, output_path, END_OF_DOCUMENT)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the bytes each document duplicates from earlier ones, and hash the remaining bytes."""
    return remove_repeats(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's position in a mixture with weights capped so no source dominates."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    return schedule_sources(documents, compute_capped_weights(documents))


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect each document's licenses: ``base_labels`` (matched by name only) and all ``labels``."""
    return scan_licenses(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_rankings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    return rank_documents(documents, read_corpus_table(spark, corpus_dir, "benchmark"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each one's position and CRC-32."""
    pieces = split_documents(
        read_corpus_table(spark, corpus_dir, "documents"), END_OF_PACKED_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report what five standard filters remove per language, at each step of every ordering."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    filter_results = evaluate_standard_filters(
        documents, read_corpus_table(spark, corpus_dir, "labels")
    )
    return audit_filter_orders(
        filter_results, Lattice("ABCDE"), labels=("good", "toxic")
    )


def chat_digests(conversations: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Format and stage conversations, then hash the text decoded from their token ids and masks.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline.
    ``loss_sha256`` covers the text selected by the loss mask.
    """
    formatted = staged(format_conversations(conversations, part_chars=part_chars))
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parts = parse_conversations(formatted).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        "loss_text",
        F.length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        _digest_parts, from_arrow_schema(_CHAT_DIGESTS_SCHEMA)
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation by streaming its parts in order, as SHA-256 cannot be parallelized."""
    parts = (
        part for batch in chunks(batches, "transcript") for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_CHAT_DIGESTS_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

"""Helpers for small test corpora. All text, pages and chat turns in this folder are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "start",
    "seed",
    "digest",
    "fingerprint",
    "root",
    "copy",
    "lines",
    "kept",
    "n_words",
    "slot",
    "cell",
    "stream",
    "host",
    "verdict",
    "part",
    "end",
    "owner",
    "a.b",
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Different seeds share no long substrings."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return (
        " ".join(f"{word}." if n % 9 == 8 else word for n, word in enumerate(words))
        + "."
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], fields
    )
    extra_cols = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in fields.names
    )
    return spark.createDataFrame(arrow_table).select("*", *extra_cols).repartition(3)


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank or very long text, null or reused IDs, and duplicates."""
    texts = [None, "", " \t\n", "one", "two words", generate_text(first_id, 40_000)]
    duplicate_row = (first_id - 1, generate_text(first_id - 1, 70))
    same_id_rows = [
        (first_id - 2, generate_text(first_id - 2, 70)),
        (first_id - 2, generate_text(first_id - 3, 70)),
    ]
    null_id_rows = [(None, generate_text(first_id - 4, 70)), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        *null_id_rows,
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_duckdb_query(corpus_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``corpus_dir`` and return the rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "labels"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).fetchall()

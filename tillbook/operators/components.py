"""Connected components using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). A chain of n nodes takes about log n steps.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookup
from tillbook.sources.scratch import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the smallest node in its component, ``root``, omitting roots.

    ``links`` has two columns of the same orderable type, such as string or long, in either order.
    """
    src, dst = links.columns
    edges = links.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = checkpoint(_contract_local_components(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Run union-find independently on each Arrow batch of the sorted edges.

    When linked nodes tend to be close in sort order, this leaves little work for the star steps.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_root(parents: dict, node: object) -> object:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for batch in batches:
            parents = {}
            for edge in zip(*batch.to_pydict().values()):
                low, high = sorted(find_root(parents, endpoint) for endpoint in edge)
                if low != high:
                    parents[high] = low
            star_edges = {
                "node": list(parents),
                "root": [find_root(parents, node) for node in parents],
            }
            yield pa.RecordBatch.from_pydict(star_edges, batch.schema)

    return (
        edges.distinct()
        .orderBy("node", "root")
        .mapInArrow(contract_batches, edges.schema)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    leaves = edges.select("node", F.lit(True).alias("is_leaf"))
    endpoints = leaves.union(edges.select("root", F.lit(False)))
    is_invalid_leaf = F.bool_or("is_leaf") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_invalid_leaf.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_roots, ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _get_min_roots(edges), ["node"], "inner")
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()

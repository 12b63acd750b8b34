"""Distributed connected components for graphs that need not fit on one machine.

Each iteration alternates the large-star step of Kiveris et al. (2014) with a partition-local
contraction, which subsumes their small-star step.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cohortkit.llm.frames import map_batches, materialize_and_cleanup
from cohortkit.operators.skew import lookup_join
from cohortkit.session import get_group_row_limit

EDGE_SCHEMA = "node bigint, parent bigint"

_GROUPS_PER_CONTRACTION = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a (`node`, `parent`) edge list to the minimum node of its component.

    The result has the same two columns and no row for the minimum node itself.
    """
    edges = _contract_edges(materialize_and_cleanup(edges))
    while not _is_star_forest(edges):
        min_parents = materialize_and_cleanup(
            edges.groupBy("node").agg(F.min("parent")).toDF("via", "next")
        )
        keyed_edges = edges.withColumnRenamed("parent", "via")
        joined = lookup_join(
            keyed_edges, min_parents, ["via"], "left", min_parents.count()
        )
        edges = _contract_edges(
            joined.select("node", coalesce("next", "via").alias("parent"))
        )
    return edges


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def contract_edge_stream(
    batches: Iterable[np.ndarray], max_edges: int
) -> Iterator[dict]:
    """Apply `compute_star_edges` to a stream of edges in chunks of about `max_edges`.

    Consecutive chunks overlap by one edge, so a node whose edges span both stays connected.
    """
    buffer = [np.empty((2, 0), np.int64)]
    edge_count = 0
    for batch in filter(np.size, batches):
        buffer.append(batch)
        edge_count += batch.shape[1]
        if edge_count >= max_edges:
            yield dict(zip(("node", "parent"), compute_star_edges(np.hstack(buffer))))
            buffer, edge_count = [batch[:, -1:]], 0
    yield dict(zip(("node", "parent"), compute_star_edges(np.hstack(buffer))))


def _contract_edges(edges: DataFrame) -> DataFrame:
    max_edges = get_group_row_limit(edges.sparkSession) * _GROUPS_PER_CONTRACTION

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return contract_edge_stream(
            (np.stack(batch.columns) for batch in batches), max_edges
        )

    def contract_partitions(df: DataFrame) -> DataFrame:
        # The result depends on row order, so sort to keep task retries deterministic.
        return map_batches(
            df.sortWithinPartitions("node", "parent"), contract, EDGE_SCHEMA
        )

    # The map-side pass leaves one edge per node and chunk, which avoids hot keys in the shuffle.
    contracted = contract_partitions(edges.select("node", "parent"))
    return materialize_and_cleanup(
        contract_partitions(contracted.repartition("node")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node either has one parent and no children, or has no parent."""
    child_roles = edges.select(
        "node", lit(1).alias("parents"), lit(0).alias("has_children")
    )
    roles = child_roles.union(edges.select("parent", lit(0), lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("parents") + F.max("has_children")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()

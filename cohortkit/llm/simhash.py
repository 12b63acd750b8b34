"""Near-duplicate detection with SimHash (Charikar, 2002) and a deletion-variant index.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one
segment differs by at most one bit. Each fingerprint is therefore indexed by every segment with one
bit masked out, 64 signatures in total. A self-join on the signature yields candidate pairs, whose
distance is then verified.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cohortkit.functions.columns import array_literal
from cohortkit.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edge_stream,
)
from cohortkit.llm.frames import (
    ROW_KEY,
    map_batches,
    row_key,
    materialize_and_cleanup,
    make_text_udf,
    make_temp_column_name,
)
from cohortkit.llm.ragged import expand_ranges, lengths_to_offsets
from cohortkit.llm.words import LOWER_CASE, Words
from cohortkit.operators.skew import lookup_join, repartition_by_keys
from cohortkit.session import get_group_row_limit

_FINGERPRINT_BITS = 64
_SIGNATURE_COLUMNS = ["wildcard", "variant"]
_MAX_JOIN_BUCKET_SIZE = 32
_MAX_UNSORTED_TILE_SIZE = 500
_COMPARISON_BATCH_SIZE = 1 << 19


def fingerprints_of(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Texts are
    split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle; a text with no words has fingerprint 0.
    """
    words = Words(texts, LOWER_CASE)
    nonempty_rows = np.flatnonzero(words.counts)
    widths = np.minimum(words.counts[nonempty_rows], shingle_words)
    shingle_counts = words.counts[nonempty_rows] - widths + 1
    starts = expand_ranges(words.bounds[nonempty_rows], shingle_counts)
    hashes = words.hashes(starts, starts + np.repeat(widths, shingle_counts)).view(
        np.int64
    )

    offsets = lengths_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(_FINGERPRINT_BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[nonempty_rows] |= (2 * bit_counts > shingle_counts).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row, dropping other columns.

    Two documents share an edge if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Texts are never truncated; null
    texts and texts with no words share the fingerprint 0. Duplicate rows and rows with a null id
    are grouped like any other, and a component with only null ids has a null `component_id`. Empty
    input gives empty output.
    """
    fingerprints = _compute_fingerprints(
        docs, col("doc_id").cast("long"), shingle_words
    )
    grouped = _with_component_min_key(fingerprints, max_distance)
    return grouped.select(ROW_KEY, "fingerprint", "first").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    row's content.
    """
    content_key = row_key(to_json(struct("*").dropFields("text")))
    key = struct(isnull("doc_id").alias("unnamed"), content_key.alias("row"))
    grouped = _with_component_min_key(
        _compute_fingerprints(docs, key, shingle_words), max_distance
    )
    key_col = make_temp_column_name(docs)
    keys_to_keep = materialize_and_cleanup(
        grouped.select(col("first").alias(key_col)).distinct()
    )
    distinct_rows = docs.withColumn(key_col, key).dropDuplicates([key_col])
    return distinct_rows.join(keys_to_keep, key_col, "left_semi").drop(key_col)


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct `fingerprint` values.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    n_segments = max_distance // 2 + 1
    segment_bounds = [
        _FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)
    ]
    masks = [
        (1 << end) - (1 << start) - (1 << bit)
        for start, end in pairwise(segment_bounds)
        for bit in range(start, end)
    ]
    signed_masks = array_literal(
        np.array(masks, np.uint64).view(np.int64).tolist(), "bigint"
    )
    variant = col("fingerprint").bitwiseAND(col("mask")).alias("variant")
    index = (
        repartition_by_keys(fingerprints.select("fingerprint"), "fingerprint")
        .select("fingerprint", posexplode(signed_masks).alias("wildcard", "mask"))
        .select("wildcard", variant, "fingerprint")
    )

    bucket_sizes = index.groupBy(*_SIGNATURE_COLUMNS).agg(count("*").alias("members"))
    hot_keys = materialize_and_cleanup(
        bucket_sizes.filter(col("members") > _MAX_JOIN_BUCKET_SIZE)
    )
    join_hot_keys = partial(
        lookup_join, index, hot_keys, _SIGNATURE_COLUMNS, lookup_rows=hot_keys.count()
    )
    small_bucket_edges = _join_small_buckets(
        join_hot_keys("left_anti"), segment_bounds, max_distance
    )
    return small_bucket_edges.union(
        _tile_large_buckets(join_hot_keys("inner"), max_distance)
    )


def iter_near_duplicate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each near-duplicate pair in a tile at least once, in bounded (2, n) batches."""
    for ring, lookahead in _build_ring_orderings(fingerprints, max_distance):
        if not lookahead:
            continue
        neighbors = sliding_window_view(
            np.append(ring[1:], ring[:lookahead]), lookahead
        )
        batch_size = max(1, _COMPARISON_BATCH_SIZE // lookahead)
        for start in range(0, len(ring), batch_size):
            left = ring[start : start + batch_size]
            right = neighbors[start : start + batch_size]
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(
                np.flatnonzero(distances <= max_distance), lookahead
            )
            yield np.stack([left[rows], right[rows, columns]])


def _compute_fingerprints(
    docs: DataFrame, key: Column, shingle_words: int
) -> DataFrame:
    simhash_fn = partial(fingerprints_of, shingle_words=shingle_words)
    simhash_udf = make_text_udf(docs.sparkSession, simhash_fn, "bigint")
    return materialize_and_cleanup(
        docs.select(key.alias(ROW_KEY), simhash_udf("text").alias("fingerprint"))
    )


def _with_component_min_key(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `first`, the smallest key in each row's component. Equal fingerprints share a node."""
    nodes = materialize_and_cleanup(
        fingerprints.groupBy("fingerprint").agg(
            F.min(ROW_KEY).alias("first"), count("*").alias("rows")
        )
    )
    parents = connected_components(find_near_duplicate_edges(nodes, max_distance)).toDF(
        "fingerprint", "parent"
    )
    root = coalesce("parent", "fingerprint")
    with_roots = materialize_and_cleanup(
        nodes.join(parents, "fingerprint", "left").withColumn("parent", root)
    )
    aggs = F.min("first").alias("first"), F.sum("rows").alias("rows")
    groups = materialize_and_cleanup(
        with_roots.groupBy("parent").agg(*aggs).filter(col("rows") > 1).drop("rows")
    )
    members = lookup_join(
        with_roots.drop("first"), groups, ["parent"], "inner", groups.count()
    )
    members = materialize_and_cleanup(members.select("fingerprint", "first"))
    joined = lookup_join(
        fingerprints, members, ["fingerprint"], "left", members.count()
    )
    return joined.withColumn("first", coalesce("first", ROW_KEY))


def _join_small_buckets(
    index: DataFrame, segment_bounds: list[int], max_distance: int
) -> DataFrame:
    """Find near-duplicate pairs in small buckets with a self-join on the signature."""
    diff_bits = col("node").bitwiseXOR(col("parent"))
    # A pair with an identical segment matches on all of that segment's variants; keep the first.
    is_canonical = (getbit(diff_bits, "wildcard") == 1) | col("wildcard").isin(
        segment_bounds
    )
    left, right = (
        index.withColumnRenamed("fingerprint", name) for name in ("node", "parent")
    )
    return (
        left.join(right.hint("merge"), _SIGNATURE_COLUMNS)
        .filter((col("node") > col("parent")) & (bit_count(diff_bits) <= max_distance))
        .filter(is_canonical)
        .select("node", "parent")
    )


def _tile_large_buckets(index: DataFrame, max_distance: int) -> DataFrame:
    """Find near duplicates in skewed buckets, returning spanning edges instead of all pairs.

    Each bucket is hash-partitioned into blocks of bounded size, and each pair of blocks forms a
    tile that is processed by one task.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tiles = (tile.values.to_numpy() for batch in batches for tile in batch["tile"])
        pairs = (
            chunk
            for tile in tiles
            for chunk in iter_near_duplicate_pairs(tile, max_distance)
        )
        return contract_edge_stream(pairs, _COMPARISON_BATCH_SIZE)

    n_blocks = ceil(2 * col("members") / get_group_row_limit(index.sparkSession))
    block = pmod(xxhash64("fingerprint"), n_blocks)
    other_block = col("other")
    tile_id = least(block, other_block) * n_blocks + greatest(block, other_block)
    replicated = index.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    ).select(*_SIGNATURE_COLUMNS, "fingerprint", tile_id.alias("pair"))
    tiles = (
        repartition_by_keys(replicated, *_SIGNATURE_COLUMNS, "pair")
        .groupBy(*_SIGNATURE_COLUMNS, "pair")
        .agg(collect_list("fingerprint").alias("tile"))
    )
    return map_batches(tiles.select("tile"), find_edges, EDGE_SCHEMA)


def _build_ring_orderings(
    fingerprints: np.ndarray, max_distance: int
) -> list[tuple[np.ndarray, int]]:
    """Return (circular ordering, lookahead) tuples that together cover every near-duplicate pair.

    A lookahead of half the ring covers all pairs in any ordering. Alternatively, by the pigeonhole
    principle, a near-duplicate pair agrees on at least one of any `max_distance + 1` disjoint bit
    sets, so with one ring sorted by each set the lookahead only has to span the longest run of
    equal keys. The strategy that needs fewer comparisons is returned.
    """
    brute_force = [(fingerprints, len(fingerprints) // 2)]
    if len(fingerprints) <= _MAX_UNSORTED_TILE_SIZE:
        return brute_force
    bits = np.int64(1) << np.arange(_FINGERPRINT_BITS)
    varying_bits = bits[
        bits & np.bitwise_or.reduce(fingerprints ^ fingerprints[0]) != 0
    ]
    sorted_rings = []
    for i in range(max_distance + 1):
        keys = fingerprints & np.bitwise_or.reduce(varying_bits[i :: max_distance + 1])
        sorted_rings.append(
            (
                fingerprints[np.argsort(keys)],
                int(np.unique_counts(keys).counts.max()) - 1,
            )
        )
    return min(
        brute_force,
        sorted_rings,
        key=lambda rings: sum(lookahead for _, lookahead in rings),
    )

"""Best-fit bin packing of documents into training sequences, in bulk-synchronous rounds.

Each round sorts the pending pieces and the free gaps together by descending size, then pairs them
by bracket matching, with gaps as opening brackets and pieces as closing brackets. Each piece gets
the smallest gap that fits it and is not assigned to a longer piece. Pieces competing for the same
gap are assigned in rank order, each taking the next larger gap. A matched gap and piece share a
nesting level, which is a prefix sum, so each range of the sort order can be processed in its own
task. The gaps are then updated, and unmatched pieces carry over to the next round.

Only counts by size or range are collected to the driver. The number of rounds is logarithmic in the
capacity and nearly independent of the data volume.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortkit.functions.columns import array_literal
from cohortkit.llm.frames import (
    map_batches,
    materialize_and_cleanup,
    slice_batches,
    make_temp_column_name,
)
from cohortkit.llm.ragged import (
    build_binary_array,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from cohortkit.llm.tokenization import ENCODE_BATCH_BYTES, DocumentTokenizer
from cohortkit.operators.ranking import exclusive_cumsum
from cohortkit.session import get_shuffle_partitions

_MAX_RANGES = 1 << 16
_MIN_ROWS_PER_RANGE = 100


def tokenize_and_split(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split only documents longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and
    `ids` (little-endian uint32). Every piece of a document except the first has `capacity` tokens.
    A null or empty text produces one piece of length 1, duplicate rows produce duplicate pieces,
    and rows with a null id are kept. Other columns are dropped.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
            token_ids, doc_offsets = tokenizer.encode(batch["text"])
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = lengths_to_row_indices(piece_counts)
            piece_indices = expand_ranges(0, piece_counts)
            piece_offsets = np.append(
                0,
                doc_offsets[row_indices + 1]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity,
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_offsets[:-1] - doc_offsets[row_indices],
                "length": np.diff(piece_offsets),
                "ids": build_binary_array(token_ids, piece_offsets),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"), tokenize_batches, schema
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Sequences are filled contiguously from offset 0, longest piece first, with ties broken by input
    order. Raises `ValueError` if any `length` is null or outside 1 to `capacity`. All rows and
    their other columns are preserved, and empty input produces empty output.
    """
    row_id_col = make_temp_column_name(pieces)
    pieces = materialize_and_cleanup(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "zstd"
    )
    sizes = pieces.select(
        col(row_id_col).alias("id"), col("length").cast("long").alias("size")
    )
    is_valid_size = coalesce(col("size").between(1, capacity), lit(False))
    max_id, num_invalid = sizes.agg(F.max("id"), count_if(~is_valid_size)).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length from 1 to {capacity}"
        )

    # No two pieces longer than half the capacity can share a sequence, so each starts a new one.
    is_large = 2 * col("size") > capacity
    assignments = [
        sizes.filter(is_large).select("id", "size", col("id").alias("sequence_id"))
    ]
    entry_size = when(is_large, capacity - col("size")).otherwise(col("size"))
    state = sizes.select((~is_large).alias("is_piece"), "id", entry_size.alias("size"))
    next_id = (max_id or 0) + 1

    while True:
        gap_counts, piece_counts = _count_by_size(state, capacity)
        if not piece_counts.any():
            break
        num_new = _min_new_sequences(piece_counts, gap_counts)
        new_sequences = state.sparkSession.range(next_id, next_id + num_new)
        next_id, gap_counts[capacity] = (
            next_id + num_new,
            gap_counts[capacity] + num_new,
        )
        usable_entries = state.filter(
            col("size") >= int(np.flatnonzero(piece_counts)[0])
        )
        entries = usable_entries.union(
            new_sequences.select(lit(False), "id", lit(capacity))
        )

        round_result = materialize_and_cleanup(
            _match_pieces_to_gaps(
                _with_nesting_levels(
                    _split_gaps_into_slots(entries, piece_counts, gap_counts), capacity
                )
            )
        )
        assignments.append(
            round_result.select(inline("taken"), col("id").alias("sequence_id"))
        )
        state = round_result.drop("taken")

    offset = exclusive_cumsum("size", ["sequence_id"], [desc("size"), "id"]).alias(
        "offset"
    )
    placements = reduce(DataFrame.union, assignments).select(
        "id", "sequence_id", offset
    )
    unassigned_pieces = pieces.drop("sequence_id", "offset")
    return unassigned_pieces.join(
        placements.withColumnRenamed("id", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' `doc_ids`, `lengths` and concatenated `ids`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _count_by_size(entries: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms for gaps (row 0) and pieces (row 1)."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in entries.groupBy("is_piece", "size").count().collect():
        counts[int(is_piece), size] = count
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, from the pending token and piece counts.

    For any size, pieces of at least that size only fit into gaps of at least that size.
    """
    sizes = np.arange(len(piece_counts))
    capacity, lower_bound = sizes[-1], 0
    for size in np.flatnonzero(piece_counts):
        excess_tokens = (piece_counts[size:] - gap_counts[size:]) @ sizes[size:]
        excess_pieces = piece_counts[size:].sum() - gap_counts @ (sizes // size)
        pieces_per_sequence = capacity // size
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // pieces_per_sequence),
        )
    return int(lower_bound)


def _split_gaps_into_slots(
    entries: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Split large gaps into slots that each fit the longest pending piece.

    This lets a sequence accept many short pieces in one round. The smallest gaps are split first,
    and only as many as the pending pieces can fill. `room` holds the size before splitting.
    """
    max_piece_size = int(np.flatnonzero(piece_counts)[-1])
    remaining_pieces = int(piece_counts.sum())
    slots_by_size = np.ones(len(gap_counts), np.int64)
    for size in max_piece_size + np.flatnonzero(gap_counts[max_piece_size:]):
        slots_by_size[size] = np.clip(
            -(-remaining_pieces // gap_counts[size]), 1, size // max_piece_size
        )
        remaining_pieces -= slots_by_size[size] * gap_counts[size]

    num_slots = when(col("is_piece"), 1).otherwise(
        _array_lookup(slots_by_size, col("room"))
    )
    size = when(
        col("slot") == 1, col("room") - (num_slots - 1) * max_piece_size
    ).otherwise(max_piece_size)
    return (
        entries.withColumnRenamed("size", "room")
        .withColumn("slot", explode(sequence(lit(1), num_slots)))
        .withColumn("size", size)
    )


def _with_nesting_levels(entries: DataFrame, capacity: int) -> DataFrame:
    """Range-partition by descending size, gaps first on ties, and add each entry's nesting `level`.

    Each range holds either gaps or pieces of a single size. A skewed size with more than one task's
    share of rows is split across several ranges by a hash of the id.
    """
    counts = _count_by_size(entries, capacity).T[::-1].ravel()
    target_ranges = min(get_shuffle_partitions(entries.sparkSession), _MAX_RANGES)
    rows_per_range = max(counts.sum() // target_ranges, _MIN_ROWS_PER_RANGE)
    ranges_per_key = np.maximum(-(-counts // rows_per_range), 1)
    sort_key = 2 * (capacity - col("size")) + col("is_piece").cast("int")
    salt = pmod(xxhash64("id"), _array_lookup(ranges_per_key, sort_key))
    partitioned = entries.withColumn(
        "range", _array_lookup(lengths_to_offsets(ranges_per_key), sort_key) + salt
    )
    if ranges_per_key.max() > 1:
        counts_by_range = dict(partitioned.groupBy("range").count().collect())
        counts = np.array(
            [
                counts_by_range.get(range_id, 0)
                for range_id in range(ranges_per_key.sum())
            ]
        )

    signs = np.repeat(np.resize([1, -1], len(ranges_per_key)), ranges_per_key)
    base_level = _array_lookup(lengths_to_offsets(signs * counts), col("range"))
    rank = row_number().over(Window.partitionBy("range").orderBy("id", "slot"))
    return partitioned.withColumn(
        "level", base_level + when(col("is_piece"), 1 - rank).otherwise(rank)
    )


def _match_pieces_to_gaps(entries: DataFrame) -> DataFrame:
    """Return the next state: unmatched pieces, and each gap with its new size and `taken` pieces.

    Gaps and pieces alternate within a level, and a level has at most one of each per size.
    """
    level_window = Window.partitionBy("level").orderBy("range")
    paired = entries.withColumns(
        {
            "piece": when(
                ~col("is_piece"), lead(struct("id", "size")).over(level_window)
            ),
            "is_placed": col("is_piece") & lag("id").over(level_window).isNotNull(),
        }
    )
    assigned_tokens = coalesce(F.sum("piece.size"), lit(0))
    return (
        paired.filter(~col("is_placed"))
        .groupBy("is_piece", "id")
        .agg(
            (F.max("room") - assigned_tokens).alias("size"),
            collect_list("piece").alias("taken"),
        )
    )


def _array_lookup(values: np.ndarray, index: Column) -> Column:
    return get(array_literal(values.tolist(), "bigint"), index.cast("int"))

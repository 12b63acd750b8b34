"""Candidate generation for passage deduplication: pair spans with their possible earlier sources.

Comparing all pairs of documents is quadratic. A single shuffle of sliding-window hashes narrows the
search to the spans that could match.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from cohortkit.llm.frames import map_batches, slice_batches
from cohortkit.llm.ragged import build_binary_array, flatten, lengths_to_offsets
from cohortkit.llm.words import VERBATIM, Words, fibonacci_hash

BLOCK_WORDS = 256

_ROUTES = "doc_id bigint, start int, end int, source_id bigint, source_start int, source_end int"
_STRETCH = [("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")]
_ROUTE = np.dtype(
    [*_STRETCH, ("source_id", "<i8"), ("source_start", "<i4"), ("source_end", "<i4")]
)
_PACKED_ROUTES = "bucket bigint, routes binary"
_TEXT_BYTES_AT_ONCE = 4 << 20


class _Windows(NamedTuple):
    hashes: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def take(self, selector: np.ndarray) -> "_Windows":
        return _Windows(*(column[selector] for column in self))


_PACKED_AS = _Windows(np.uint64, np.int64, np.int32)


def find_candidate_routes(docs: DataFrame, window: int) -> DataFrame:
    """Return routes, each pairing a word span in `doc_id` with a span in a smaller `source_id`.

    Every run of `window` words that also occurs in an earlier document is contained in both the
    span and the source span of some route. A span covers the windows that start in one block of
    `BLOCK_WORDS` words. `doc_id` must not be null.

    Each task first matches its own windows and emits one document per hash. This map-side combine
    keeps a very common passage from skewing the bucket it hashes to.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_buckets = math.ceil(total_bytes / _TEXT_BYTES_AT_ONCE)

    def match_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, _TEXT_BYTES_AT_ONCE):
            windows = _hash_windows(batch, window)
            earliest_indices = _find_earliest_windows(windows)
            yield _pack_routes(
                _build_routes(windows, earliest_indices, window), num_buckets
            )
            yield _pack_windows(
                _select_unrouted_windows(windows, earliest_indices), num_buckets
            )

    def match_by_hash(table):
        arrays = (
            flatten(table[name], dtype)[0]
            for name, dtype in _PACKED_AS._asdict().items()
        )
        windows = _Windows(*arrays)
        routes = flatten(table["routes"], _ROUTE)[0], _build_routes(
            windows, _find_earliest_windows(windows), window
        )
        return pa.table(_pack_routes(np.concatenate(routes), num_buckets))

    def merge_by_document(table):
        merged = _merge_routes(flatten(table["routes"], _ROUTE)[0])
        return pa.table({name: merged[name].copy() for name in _ROUTE.names})

    # Sort so that a retried task slices its rows identically, since some buckets may already hold
    # output from its first attempt.
    sorted_docs = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    packed_schema = f"{_PACKED_ROUTES}, hashes binary, doc_ids binary, positions binary"
    return (
        map_batches(sorted_docs, match_within_task, packed_schema)
        .groupBy("bucket")
        .applyInArrow(match_by_hash, _PACKED_ROUTES)
        .groupBy("bucket")
        .applyInArrow(merge_by_document, _ROUTES)
    )


def _hash_windows(batch: pa.RecordBatch, window: int) -> _Windows:
    words = Words(batch["text"], VERBATIM)
    starts = words.windows(window)
    row_indices = words.text_of[starts]
    positions = (starts - words.bounds[row_indices]).astype(_PACKED_AS.positions)
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    return _Windows(words.hashes(starts, starts + window), doc_ids, positions)


def _partition_by_hash(
    keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty bucket ids, the indices that sort keys by bucket, and bucket offsets."""
    key_buckets = ((fibonacci_hash(keys) >> np.uint64(32)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    bucket_ids, bucket_sizes = np.unique(key_buckets, return_counts=True)
    return (
        bucket_ids.astype(np.int64),
        np.argsort(key_buckets, kind="stable"),
        lengths_to_offsets(bucket_sizes),
    )


def _pack_windows(windows: _Windows, num_buckets: int) -> dict:
    """Partition windows by hash and serialize each bucket as one row of three binary columns."""
    bucket_ids, order, offsets = _partition_by_hash(windows.hashes, num_buckets)
    arrays = windows.take(order)._asdict()
    return {
        "bucket": bucket_ids,
        **{name: build_binary_array(arrays[name], offsets) for name in arrays},
    }


def _pack_routes(routes: np.ndarray, num_buckets: int) -> dict:
    """Partition routes by `doc_id` and serialize each bucket as one row."""
    bucket_ids, order, offsets = _partition_by_hash(routes["doc_id"], num_buckets)
    return {
        "bucket": bucket_ids,
        "routes": build_binary_array(routes[order], offsets).cast(pa.binary()),
    }


def _find_earliest_windows(windows: _Windows) -> np.ndarray:
    """For each window, return the index of a window with the same hash in the earliest document."""
    unique_hashes, group_ids = np.unique(windows.hashes, return_inverse=True)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, windows.doc_ids)
    candidate_indices = np.flatnonzero(windows.doc_ids == min_doc_ids[group_ids])
    earliest_by_group = np.full(len(unique_hashes), len(group_ids))
    np.minimum.at(earliest_by_group, group_ids[candidate_indices], candidate_indices)
    return earliest_by_group[group_ids]


def _select_unrouted_windows(
    windows: _Windows, earliest_indices: np.ndarray
) -> _Windows:
    """Return the windows with no local source, which may still match one in another task.

    When a document repeats a window, the first and last repeats in each block are kept to preserve
    the span's bounds.
    """
    keep_mask = earliest_indices == np.arange(len(earliest_indices))
    repeat_indices = np.flatnonzero(
        ~keep_mask & (windows.doc_ids == windows.doc_ids[earliest_indices])
    )
    repeat_indices = repeat_indices[
        np.lexsort(
            (windows.positions[repeat_indices], earliest_indices[repeat_indices])
        )
    ]
    group_keys = (earliest_indices[repeat_indices] << 32) + windows.positions[
        repeat_indices
    ] // BLOCK_WORDS
    keep_mask[
        repeat_indices[
            (np.diff(group_keys, prepend=-1) != 0)
            | (np.diff(group_keys, append=-1) != 0)
        ]
    ] = True
    return windows.take(keep_mask)


def _build_routes(
    windows: _Windows, earliest_indices: np.ndarray, window: int
) -> np.ndarray:
    """Build routes from windows in later documents to their earliest occurrence."""
    is_later = windows.doc_ids > windows.doc_ids[earliest_indices]
    sides = windows.take(is_later), windows.take(earliest_indices[is_later])
    fields = [
        f
        for side in sides
        for f in (side.doc_ids, side.positions, side.positions + window)
    ]
    return _merge_routes(np.rec.fromarrays(fields, dtype=_ROUTE))


def _merge_routes(routes: np.ndarray) -> np.ndarray:
    """Merge the routes of each (block, source block) pair into one that covers all their spans."""
    blocks = routes["start"] // BLOCK_WORDS, routes["source_start"] // BLOCK_WORDS
    keys = np.stack([*blocks, routes["source_id"], routes["doc_id"]])
    order = np.lexsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[:, order], prepend=-1).any(axis=0))
    merged = np.array(routes[order[group_starts]], _ROUTE)
    for prefix in ("", "source_"):
        for name, reducer in (
            (f"{prefix}start", np.minimum),
            (f"{prefix}end", np.maximum),
        ):
            merged[name] = reducer.reduceat(routes[name][order], group_starts)
    return merged

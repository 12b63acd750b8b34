"""Vectorized word splitting and span operations on batches of UTF-8 texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from cohortkit.llm.ragged import (
    build_binary_array,
    expand_ranges,
    flatten,
    build_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    build_struct_array,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
HASH_SEED = 42

_SPACE = ord(" ")
_HASH_BATCH_SIZE = 1 << 16

Spans = tuple[np.ndarray, np.ndarray]


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally A-Z to a-z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Word splitting modes. VERBATIM splits on ASCII whitespace, and LOWER_CASE also lowercases A-Z.
# ALPHANUMERIC lowercases A-Z and keeps runs of ASCII letters, digits and non-ASCII characters.
VERBATIM = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)


def is_code_point_start(content: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (content & 0xC0) != 0x80


def hash_ranges(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte range. Viewed as int64, it matches Spark's `xxhash64`."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        ranges = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes[batch] = [
            xxh64_intdigest(content[start:end], HASH_SEED) for start, end in ranges
        ]
    return hashes


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing to 64-bit integers. The result's high bits are evenly distributed."""
    bits = values.astype(np.uint64)
    return (bits ^ (bits >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a text column, indexed consecutively across all texts.

    `joined` contains every word followed by one space, with word `i` starting at `offsets[i]`. Text
    `t` has `counts[t]` words, starting at index `bounds[t]`. A span is a half-open range of word
    indices; in a `SPANS_TYPE` column, the indices are relative to the start of each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        self._source, self._text_offsets = flatten(texts)
        delimited = np.insert(self._source, self._text_offsets[1:], _SPACE)
        content = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )
        keep_mask = content != _SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        keep_mask[self._ends] = True

        self.joined = content[keep_mask].tobytes()
        self.offsets = lengths_to_offsets(self._ends - self._starts + 1)
        self.bounds = np.searchsorted(
            self._starts, self._text_offsets + np.arange(len(texts) + 1)
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_row_indices(self.counts)

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one element per word, including its trailing space."""
        return build_binary_array(np.frombuffer(self.joined, np.uint8), self.offsets)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of `size` words within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span's words, joined by single spaces."""
        return hash_ranges(self.joined, self.offsets[starts], self.offsets[ends] - 1)

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each span, with a space after every word."""
        ranges = zip(self.offsets[starts].tolist(), self.offsets[ends].tolist())
        return pa.array(
            [self.joined[start:end] for start, end in ranges], pa.large_binary()
        )

    def merge(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Merge overlapping or adjacent spans within each text and return them in sorted order."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            np.diff(self.text_of[starts]) > 0
        )
        return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the words in each text covered by the given spans, which must not overlap."""
        return np.bincount(
            self.text_of[starts], ends - starts, len(self.counts)
        ).astype(np.int64)

    def span_column(
        self, starts: np.ndarray, ends: np.ndarray, **extra_fields
    ) -> pa.Array:
        """Group sorted spans and any extra fields into one list of structs per text."""
        text_indices = self.text_of[starts]
        text_starts = self.bounds[text_indices]
        spans = build_struct_array(
            start=starts - text_starts, end=ends - text_starts, **extra_fields
        )
        return build_list_array(spans, text_indices, len(self.counts))

    def read_spans(self, column: pa.Array) -> Spans:
        """Invert `span_column`, clipping each span to the end of its text."""
        text_indices = lengths_to_row_indices(
            column.value_lengths().fill_null(0).to_numpy()
        )
        spans = column.flatten()
        return tuple(
            self.bounds[text_indices]
            + np.minimum(spans.field(name).to_numpy(), self.counts[text_indices])
            for name in ("start", "end")
        )

    def character_ranges(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Convert word spans to code point offsets within their original texts."""
        if not len(starts):
            return starts, ends
        continuation_offsets = np.flatnonzero(~is_code_point_start(self._source))
        text_starts, char_starts, char_ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._text_offsets[self.text_of[starts]],
                *self._bytes(starts, ends),
            )
        )
        return char_starts - text_starts, char_ends - text_starts

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Remove sorted, disjoint spans from the original texts, keeping surrounding separators."""
        byte_starts, byte_ends = self._bytes(starts, ends)
        retained_ranges = zip(
            [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(self._source)]
        )
        content = np.concatenate(
            [self._source[start:end] for start, end in retained_ranges]
        )
        removed_bytes = lengths_to_offsets(byte_ends - byte_starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return build_binary_array(content, self._text_offsets - removed_bytes).view(
            pa.large_string()
        )

    def _bytes(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        inserted_spaces = self.text_of[starts]
        return (
            self._starts[starts] - inserted_spaces,
            self._ends[ends - 1] - inserted_spaces,
        )

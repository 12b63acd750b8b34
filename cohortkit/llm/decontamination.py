"""Benchmark decontamination: detect and remove benchmark passages from training documents.

The normalised benchmark items are indexed in a generalised suffix automaton. Documents are scanned
map-side, and the longest match ending at each word determines whether an item's match threshold
is reached at that position.
"""

import math
import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from cohortkit.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    materialize_and_cleanup,
    ship_library,
    make_text_udf,
    make_temp_column_name,
    with_struct_fields,
)
from cohortkit.llm.ragged import expand_ranges, build_list_array, build_struct_array
from cohortkit.llm.suffix_automaton import SuffixAutomaton
from cohortkit.llm.words import ALPHANUMERIC, SPANS_TYPE, Words

_CONTAMINATION_SCHEMA = f"""
    n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, longest_match int,
    clean_text string, still_hit boolean"""
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class _ItemIndex:
    """Suffix automaton for a benchmark shard, with each n-gram's state mapped to its items."""

    automaton: SuffixAutomaton
    item_ids: pa.Array
    marks: dict[
        int, np.ndarray
    ]  # window size -> sorted `state * len(item_ids) + item` keys

    @classmethod
    def build(cls, items: pa.Table, window: int, coverage: float) -> "_ItemIndex":
        words = Words(items["text"], ALPHANUMERIC)
        automaton = SuffixAutomaton.build(words, np.arange(len(items)))
        lengths, states = automaton.matching_statistics(words)
        window_sizes = np.clip(
            np.ceil(np.round(words.counts * coverage, 9)), 1, window
        ).astype(int)
        size_per_word = window_sizes[words.text_of]
        keys_by_size = {}
        for size in np.unique(size_per_word).tolist():
            end_positions = np.flatnonzero((size_per_word == size) & (lengths >= size))
            window_states = automaton.suffix_states(states[end_positions], size)
            keys_by_size[size] = np.unique(
                window_states * len(items) + words.text_of[end_positions]
            )
        return cls(automaton, items["item_id"].combine_chunks(), keys_by_size)

    def search(self, matches: "_Findings") -> None:
        words = matches.words
        lengths, states = self.automaton.matching_statistics(
            words, min(self.marks, default=1)
        )
        num_items = len(self.item_ids)
        for size, keys in self.marks.items():
            end_positions = np.flatnonzero(lengths >= size)
            window_states = self.automaton.suffix_states(states[end_positions], size)
            low, high = np.searchsorted(
                keys, [window_states * num_items, (window_states + 1) * num_items]
            )
            end_positions, low, high = (
                values[high > low] for values in (end_positions, low, high)
            )
            text_indices = words.text_of[end_positions]
            matches.spans.append((end_positions + 1 - size, end_positions + 1))
            np.maximum.at(matches.longest, text_indices, lengths[end_positions])

            _, unique_indices = np.unique(
                text_indices * len(keys) + low, return_index=True
            )
            item_counts = (high - low)[unique_indices]
            matched_items = (
                keys[expand_ranges(low[unique_indices], item_counts)] % num_items
            )
            matches.texts.append(np.repeat(text_indices[unique_indices], item_counts))
            matches.item_ids.append(self.item_ids.take(matched_items))


class _Findings:
    """Matches accumulated across indexes for one slice of texts."""

    def __init__(self, words: Words, prior_spans: pa.Array):
        self.words = words
        self.spans = [words.read_spans(prior_spans)]
        self.longest = np.zeros(len(words.counts), np.int32)
        self.texts = [np.empty(0, int)]
        self.item_ids = [pa.array([], pa.string())]

    def columns(self) -> dict:
        """Build the result columns. `clean_text` is null for texts without hits."""
        words = self.words
        text_indices = np.concatenate(self.texts)
        spans = words.merge(*np.concatenate(self.spans, axis=1))
        order = np.argsort(text_indices)
        item_ids = pa.concat_arrays(self.item_ids).take(order)
        hit_counts = words.covered(*spans)
        return dict(
            n_words=words.counts,
            n_hit=hit_counts,
            hit_spans=words.span_column(*spans),
            item_ids=build_list_array(item_ids, text_indices[order], len(words.counts)),
            longest_match=self.longest,
            clean_text=pc.if_else(hit_counts > 0, words.without(*spans), None),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    shard_bytes: int = 2 << 20,
    shards_per_pass: int = 8,
) -> DataFrame:
    """Flag the words in `docs` that match part of a `benchmark` item (`item_id`, `text`).

    Words are runs of letters and digits, with A-Z lowercased. A match is a hit if it is at least
    `window` words long or covers at least the `coverage` fraction of its item. Adds `n_words`,
    `n_hit`, `hit_spans` (word offsets, end-exclusive), `item_ids` (distinct, sorted as strings),
    `longest_match` (the longest run of words shared with one item at a hit) and `clean_text` (the
    text with its hit spans removed). Text without hits, including null, is unchanged. `still_hit`
    flags the rare case where removing a span joins two fragments of an item into a new match in
    `clean_text`.

    Null text has no words. Items with a null ID produce hits but are omitted from `item_ids`, and
    duplicate items are listed once.

    Text is never truncated. All rows are preserved, including duplicates and rows with a null ID,
    and empty input produces an empty result. Input columns pass through, unless overwritten by an
    output column of the same name.

    The benchmark is split into shards of about `shard_bytes` of text, with one automaton each, and
    `shards_per_pass` of them are broadcast at a time. A larger benchmark requires more passes over
    the documents.
    """
    indexes, num_shards = _build_benchmark_indexes(
        benchmark, window, coverage, shard_bytes
    )
    annotated = _scan_in_passes(docs, indexes, num_shards, shards_per_pass)
    if num_shards <= shards_per_pass:
        return annotated

    # Spans are removed in the last pass, so the cleaned text must be rechecked against all shards.
    cleaned = annotated.filter("n_hit > 0").select(
        row_key().alias("origin"), "doc_id", col("clean_text").alias("text")
    )
    residual_hits = _scan_in_passes(
        materialize_and_cleanup(cleaned), indexes, num_shards, shards_per_pass
    ).filter("n_hit > 0")
    residual_flags = residual_hits.select(
        col("origin").alias(ROW_KEY), lit(True).alias("still_hit")
    )
    annotated = join_on_row_key(
        annotated, row_key(), materialize_and_cleanup(residual_flags.distinct())
    )
    return annotated.withColumn("still_hit", isnotnull("still_hit"))


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.8, **limits
) -> DataFrame:
    """Run `find_contamination` and drop documents with over `max_hit_share` of their words hit.

    These would have little original content left. Documents flagged `still_hit` are also dropped,
    so the `clean_text` of every remaining row is free of matches.
    """
    annotated = find_contamination(docs, benchmark, **limits)
    return annotated.filter(
        (col("n_hit") <= max_hit_share * col("n_words")) & ~col("still_hit")
    )


def _build_benchmark_indexes(
    benchmark: DataFrame, window: int, coverage: float, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of pickled indexes, built on the executors, and the number of shards."""
    ship_library(benchmark.sparkSession.sparkContext)

    def build_shard_index(items):
        pickled_index = pickle.dumps(_ItemIndex.build(items, window, coverage))
        return pa.table({"shard": items["shard"][:1], "items": [pickled_index]})

    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / shard_bytes)
    sharded = items.withColumn("shard", pmod(xxhash64("item_id", "text"), num_shards))
    indexes = sharded.groupBy("shard").applyInArrow(
        build_shard_index, "shard bigint, items binary"
    )
    return materialize_and_cleanup(indexes), num_shards


def _scan_in_passes(
    docs: DataFrame, indexes: DataFrame, num_shards: int, shards_per_pass: int
) -> DataFrame:
    def broadcast_shards(first_shard: int) -> Broadcast:
        pass_shards = indexes.filter(
            col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        )
        shard_indexes = [pickle.loads(row.items) for row in pass_shards.collect()]
        return docs.sparkSession.sparkContext.broadcast(shard_indexes)

    pass_results = []
    for first_shard in range(shards_per_pass, num_shards, shards_per_pass):
        broadcast_indexes = broadcast_shards(first_shard)
        keyed = _with_null_result_columns(docs.select(row_key().alias(ROW_KEY), "text"))
        pass_results.append(
            materialize_and_cleanup(
                _scan(keyed, broadcast_indexes)
                .filter("n_hit > 0")
                .drop("text", "clean_text")
            )
        )
        broadcast_indexes.destroy()
    annotated = (
        join_on_row_key(docs, row_key(), _merge_pass_results(pass_results))
        if pass_results
        else _with_null_result_columns(docs)
    )
    return _scan(annotated, broadcast_shards(0))


def _with_null_result_columns(docs: DataFrame) -> DataFrame:
    column_types = {
        "hit_spans": SPANS_TYPE,
        "item_ids": "array<string>",
        "longest_match": "int",
    }
    return docs.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in column_types.items()}
    )


def _merge_pass_results(pass_results: Sequence[DataFrame]) -> DataFrame:
    """Aggregate to one row per document. Each pass contributes at most one row per document."""
    array_aggs = [
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    ]
    grouped_hits = reduce(DataFrame.union, pass_results).groupBy(ROW_KEY)
    return materialize_and_cleanup(
        grouped_hits.agg(*array_aggs, F.max("longest_match").alias("longest_match"))
    )


def _scan(docs: DataFrame, indexes: Broadcast) -> DataFrame:
    """Scan documents against the broadcast indexes and merge in the matches from earlier passes."""

    def find_matches(texts: pa.Array, prior_spans: pa.Array) -> dict:
        matches = _Findings(Words(texts, ALPHANUMERIC), prior_spans)
        for index in indexes.value:
            index.search(matches)
        return matches.columns()

    def search(texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        matches = find_matches(texts, prior_spans)
        residual_matches = find_matches(
            matches["clean_text"], pa.nulls(len(texts), prior_spans.type)
        )
        return build_struct_array(**matches, still_hit=residual_matches["n_hit"] > 0)

    temp_column = make_temp_column_name(docs)
    search_udf = make_text_udf(
        docs.sparkSession, search, _CONTAMINATION_SCHEMA, _SLICE_BYTES
    )
    result = col(temp_column)
    item_ids = array_union(result.item_ids, coalesce("item_ids", array()))
    merged = (
        result.withField("item_ids", sort_array(array_compact(item_ids)))
        .withField("longest_match", greatest(result.longest_match, "longest_match"))
        .withField("clean_text", coalesce(result.clean_text, "text"))
    )
    scanned = docs.withColumn(temp_column, search_udf("text", "hit_spans"))
    return with_struct_fields(scanned, merged).drop(temp_column)

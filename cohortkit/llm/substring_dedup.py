"""Exact substring deduplication across documents, using suffix automata.

The reference is the set of passages that later documents may duplicate. It is partitioned into
shards of bounded size, a suffix automaton is built for each shard, and documents are streamed
through the automata to compute their matching statistics. Maximal matches that meet the length
threshold are removed.

The hottest shards are broadcast. The reference grows with the corpus, so shards beyond the
broadcast size limit are instead shuffled with their documents, and each task builds the automaton
it needs.
"""

import math
import pickle
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortkit.functions.columns import integer_divide
from cohortkit.llm.frames import (
    ROW_KEY,
    SLICE_BYTES,
    ddl_to_arrow_schema,
    join_on_row_key,
    conform_to_schema,
    map_batches,
    row_key,
    materialize_and_cleanup,
    slice_batches,
    make_text_udf,
    with_struct_fields,
)
from cohortkit.llm.passage_routing import BLOCK_WORDS, find_candidate_routes
from cohortkit.llm.ragged import lengths_to_row_indices, build_struct_array
from cohortkit.llm.suffix_automaton import SuffixAutomaton
from cohortkit.llm.words import SPANS_TYPE, VERBATIM, Words
from cohortkit.operators.skew import lookup_join, repartition_by_keys

_MATCH_SCHEMA = "doc_id bigint, content bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
)
_SECTION_WORDS = 16 * BLOCK_WORDS
_STREAMED_PER_REFERENCE_WORD = 5
_MAX_BROADCAST_SHARDS = 1_000


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 150_000,
    broadcast_words: int = 600_000,
) -> DataFrame:
    """Remove every run of `min_words` or more words that occurs in a document with a smaller id.

    Texts are split on ASCII whitespace, and words are compared exactly against the original input
    texts. Adds `n_words`, `n_removed`, `removed_spans` (word offsets, end exclusive) and
    `kept_text`.

    Repeats within a document or between rows with the same id are kept. Rows with a null id cannot
    be ordered, so they are neither deduplicated nor matched against. A null text yields no kept
    text. Texts are never truncated. All rows are preserved, including duplicates and those with a
    null id, and empty input gives empty output. Input columns pass through unless an added column
    has the same name.

    An automaton uses about 60 bytes per word. `shard_words` is the mean automaton size in words,
    and at most `broadcast_words` words are broadcast. Hashes are used only for routing, so there
    are no false positives; at worst, a 64-bit collision causes one window to be missed.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull() & col("text").isNotNull())
    routes = materialize_and_cleanup(find_candidate_routes(valid_docs, min_words))
    passages = materialize_and_cleanup(
        _extract_passages(valid_docs, _assign_shards(routes, shard_words))
    )

    shard_loads = materialize_and_cleanup(_compute_shard_loads(passages))
    is_broadcast = col("shard").isin(_select_hot_shards(shard_loads, broadcast_words))
    matches = _match_by_broadcast(passages.filter(is_broadcast), min_words).union(
        _match_by_shuffle(
            passages.filter(~is_broadcast), shard_loads, shard_words, min_words
        )
    )
    spans = matches.groupBy(struct("doc_id", "content").alias(ROW_KEY)).agg(
        collect_set(struct("start", "end")).alias("removed_spans")
    )
    remove_udf = make_text_udf(docs.sparkSession, _remove_spans, _RESULT_SCHEMA)
    return with_struct_fields(
        join_on_row_key(docs, row_key(), materialize_and_cleanup(spans)),
        remove_udf("text", "removed_spans"),
    )


def _assign_shards(routes: DataFrame, shard_words: int) -> DataFrame:
    """Return the spans to extract per document, each with its shard and `is_reference` flag."""
    source_block = integer_divide(col("source_start"), BLOCK_WORDS).alias("block")
    bounds = F.min("source_start").alias("source_start"), F.max("source_end").alias(
        "end"
    )
    reference = materialize_and_cleanup(
        routes.groupBy("source_id", source_block).agg(*bounds)
    )
    total_words = reference.agg(F.sum(col("end") - col("source_start"))).first()[0] or 1
    section = integer_divide(col("source_start"), _SECTION_WORDS)
    shard = pmod(
        xxhash64("source_id", section), math.ceil(total_words / shard_words)
    ).alias("shard")

    streamed = (
        routes.groupBy("doc_id", shard, integer_divide(col("start"), BLOCK_WORDS))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "shard", "start", "end", lit(False).alias("is_reference"))
    )
    spans = streamed.union(
        reference.select("source_id", shard, "source_start", "end", lit(True))
    )
    span = struct("shard", "start", "end", "is_reference")
    return materialize_and_cleanup(
        spans.groupBy("doc_id").agg(collect_list(span).alias("stretches"))
    )


def _extract_passages(docs: DataFrame, spans_by_doc: DataFrame) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, SLICE_BYTES):
            words = Words(batch["text"], VERBATIM)
            spans = batch["stretches"]
            starts, ends = words.read_spans(spans)
            rows, flat_spans = (
                lengths_to_row_indices(spans.value_lengths().to_numpy()),
                spans.flatten(),
            )
            yield {
                **{name: batch[name].take(rows) for name in ("doc_id", "content")},
                **{
                    name: flat_spans.field(name)
                    for name in ("shard", "start", "is_reference")
                },
                "n_words": ends - starts,
                "text": words.passages(starts, ends),
            }

    schema = """
        shard bigint, is_reference boolean, doc_id bigint, content bigint, start bigint,
        n_words bigint, text binary"""
    texts = docs.select(row_key().alias(ROW_KEY), "text").select(f"{ROW_KEY}.*", "text")
    passages = map_batches(texts.join(spans_by_doc, "doc_id"), extract, schema)
    return passages.withColumn("serial", monotonically_increasing_id())


def _compute_shard_loads(passages: DataFrame) -> DataFrame:
    """Count the reference words (`held`) and the words to match (`streamed`) per shard."""
    reference_words = when(col("is_reference"), col("n_words")).otherwise(0)
    return passages.groupBy("shard").agg(
        F.sum(reference_words).alias("held"),
        F.sum(col("n_words") - reference_words).alias("streamed"),
    )


def _select_hot_shards(shard_loads: DataFrame, max_words: int) -> list[int]:
    top_shards = shard_loads.orderBy(desc("streamed"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_sizes = accumulate(row.held for row in top_shards)
    return [
        row.shard
        for row, size in zip(top_shards, cumulative_sizes)
        if size <= max_words
    ]


def _select_reference_passages(passages: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the reference passages, deduplicated so that repeated rows cannot inflate a shard."""
    return (
        passages.filter("is_reference")
        .select("shard", "doc_id", "text", *extra_cols)
        .distinct()
    )


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Build the automata on executors, broadcast them, and match passages without a shuffle."""

    def build_shard(reference):
        serialized = pickle.dumps(_build_automaton(reference))
        return pa.table({"shard": reference["shard"][:1], "automaton": [serialized]})

    shards = _select_reference_passages(passages).groupBy("shard")
    automaton_rows = shards.applyInArrow(
        build_shard, "shard bigint, automaton binary"
    ).collect()
    automata = passages.sparkSession.sparkContext.broadcast(
        {row.shard: pickle.loads(row.automaton) for row in automaton_rows}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, 4 * SLICE_BYTES):
            for shard, automaton in automata.value.items():
                yield _find_matches(
                    automaton, batch.filter(pc.equal(batch["shard"], shard)), min_words
                )

    return map_batches(
        passages.filter(~col("is_reference")), match_batches, _MATCH_SCHEMA
    )


def _match_by_shuffle(
    passages: DataFrame, shard_loads: DataFrame, shard_words: int, min_words: int
) -> DataFrame:
    """Cogroup each shard with its passages, salting skewed shards across several tasks."""
    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def match_group(reference, streamed):
        return conform_to_schema(
            _find_matches(_build_automaton(reference), streamed, min_words), schema
        )

    n_salts = (
        integer_divide(col("streamed"), shard_words * _STREAMED_PER_REFERENCE_WORD) + 1
    )
    with_loads = lookup_join(
        passages, shard_loads, ["shard"], "inner", shard_loads.count()
    )
    reference = _select_reference_passages(with_loads, "streamed").withColumn(
        "copy", explode(sequence(lit(0), n_salts - 1))
    )
    streamed = with_loads.filter(~col("is_reference")).withColumn(
        "copy", pmod(xxhash64("serial"), n_salts)
    )
    left, right = (
        repartition_by_keys(side.toDF(*side.columns), "shard", "copy").groupBy(
            "shard", "copy"
        )
        for side in (reference, streamed)
    )
    return left.cogroup(right).applyInArrow(match_group, _MATCH_SCHEMA)


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    reference = reference.sort_by("doc_id")
    return SuffixAutomaton.build(
        Words(reference["text"], VERBATIM), reference["doc_id"].to_numpy()
    )


def _find_matches(
    automaton: SuffixAutomaton, passages: pa.Table, min_words: int
) -> dict:
    """Return the maximal spans that the passages share with earlier documents in one shard."""
    words = Words(passages["text"], VERBATIM)
    lengths, _ = automaton.matching_statistics(
        words, min_words, passages["doc_id"].to_numpy()
    )
    last_indices = np.flatnonzero(lengths >= min_words)
    starts, ends = words.merge(
        last_indices + 1 - lengths[last_indices], last_indices + 1
    )
    rows = words.text_of[starts]
    offsets = passages["start"].to_numpy()[rows] - words.bounds[rows]
    key_columns = {name: passages[name].take(rows) for name in ("doc_id", "content")}
    return {**key_columns, "start": starts + offsets, "end": ends + offsets}


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts, VERBATIM)
    merged = words.merge(*words.read_spans(spans))
    return build_struct_array(
        n_words=words.counts,
        n_removed=words.covered(*merged),
        removed_spans=words.span_column(*merged),
        kept_text=words.without(*merged),
    )

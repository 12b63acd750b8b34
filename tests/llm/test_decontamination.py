import math
import random
from collections import Counter

import pytest

from cohortkit.llm.decontamination import find_contamination, remove_contamination
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    edge_case_rows,
    plain_words,
    random_text,
    collect_row_counts,
)
from tests.support import collect_by_key, make_df, get_query_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"
ADDED_COLUMNS = (
    "n_words",
    "n_hit",
    "hit_spans",
    "item_ids",
    "longest_match",
    "clean_text",
    "still_hit",
)

# Synthetic questions, not taken from any real benchmark.
QUESTION = (
    "Which of the nine moons of Tarvel is the only one to spin backwards, and why?"
)
BENCHMARK_ITEMS = [
    *[(2, QUESTION)] * 2,
    (10, f"Again: {QUESTION[:62]}"),
    (3, "Name Tarvel's king."),
    (4, "king"),
    (None, "a question that has lost its number"),
    (5, None),
    (6, " ?! "),
    (7, "la " * 12),
    *[
        (item_id, " ".join(random.Random(item_id).choices("xy", k=item_id - 14)))
        for item_id in range(20, 32)
    ],
]


def make_contaminated_rows():
    rng = random.Random(2)
    return [
        (
            1,
            f"{random_text(rng, 30)} {QUESTION.upper().replace(' ', ' -- ')} {random_text(rng, 5)}",
        ),
        (2, " ".join(QUESTION.split()[3:12])),
        (3, "NAME tarvel’s kingdom; name Tarvel-s King"),
        (4, "So: a question that has lost its number!"),
        (5, "la " * 1_500),
        (6, f"{random_text(rng, 30_000)} {QUESTION}"),
        *[(doc_id, " ".join(rng.choices("xy", k=60))) for doc_id in range(10, 40)],
        *edge_case_rows(),
    ]


def reference_decontamination(rows, window, coverage) -> Counter:
    item_ids_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = plain_words(text)
        ngram_size = min(window, math.ceil(len(words) * coverage))
        for ngram in zip(*(words[offset:] for offset in range(ngram_size))):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words, hit_positions, item_ids = plain_words(text), set(), set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(
                zip(*(words[offset:] for offset in range(ngram_size)))
            ):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= item_ids_by_ngram[ngram]
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(map(str, item_ids - {None}))),
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("window", "coverage", "sharding"),
    [
        (10, 1.0, {}),
        (8, 0.5, {}),
        (10, 1.0, {"shard_bytes": 130, "shards_per_pass": 2}),
    ],
)
def test_hits_match_brute_force(spark, window, coverage, sharding):
    docs = documents(spark, make_contaminated_rows(), clashing=True)
    benchmark = make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    result_df = find_contamination(docs, benchmark, window, coverage, **sharding)
    assert_passes_columns_through(docs, result_df, *ADDED_COLUMNS)
    actual = collect_row_counts(result_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert actual == reference_decontamination(
        make_contaminated_rows(), window, coverage
    )


def test_removes_passages_in_one_pass_and_drops_fully_contaminated_docs(spark):
    rows = [
        (1, f"Café notes follow now. {QUESTION} Ask me."),
        (2, QUESTION),
        (3, None),
        (4, " a "),
    ]
    cleaned_df = remove_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert (
        "Exchange" not in get_query_plan(cleaned_df)
        and get_query_plan(cleaned_df).count(") ArrowEvalPython") == 1
    )
    assert collect_by_key(cleaned_df, "doc_id", "clean_text", "longest_match") == {
        1: ("Café notes follow now. ? Ask me.", 16),
        3: (None, 0),
        4: (" a ", 0),
    }


@pytest.mark.parametrize("sharding", [{}, {"shard_bytes": 200, "shards_per_pass": 1}])
def test_drops_docs_where_removal_creates_new_match(spark, sharding):
    items = [[f"{letter}{i}" for i in range(12)] for letter in "abcdefgh"]
    filler_text = random_text(random.Random(3), 40)
    nested_rows = [
        (
            doc_id,
            " ".join(
                [filler_text, *outer_item[:6], *items[doc_id - 1], *outer_item[6:]]
            ),
        )
        for doc_id, outer_item in enumerate(items)
    ]
    separated_row = (
        20,
        " ".join([*items[0][:6], *items[1], filler_text, *items[0][6:]]),
    )
    docs = documents(
        spark,
        [
            *nested_rows,
            nested_rows[0],
            (None, nested_rows[1][1]),
            separated_row,
            (21, filler_text),
        ],
    )
    benchmark = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    cleaned_df = remove_contamination(docs, benchmark, **sharding)
    assert collect_by_key(cleaned_df, "doc_id", "n_hit") == {20: 12, 21: 0}


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        documents(spark, [(1, QUESTION)]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_row_counts(result_df, *ADDED_COLUMNS) == {
        (16, 0, (), (), 0, QUESTION, False): 1
    }
    assert remove_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()

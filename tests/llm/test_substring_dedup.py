import random
from collections import Counter

import pytest

from cohortkit.llm import passage_routing
from cohortkit.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    edge_case_rows,
    random_text,
    spaced_words,
)

ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")


def reference_substring_dedup(rows, ngram_size) -> Counter:
    """Return a multiset with one `(doc_id, removed word positions, kept words)` entry per row."""

    def enumerate_ngrams(doc_id, text):
        words = spaced_words(text) if doc_id is not None else []
        return enumerate(zip(*(words[offset:] for offset in range(ngram_size))))

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(doc_id, text):
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    expected = Counter()
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(doc_id, text)
            if min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = frozenset(
            start + offset for start in starts for offset in range(ngram_size)
        )
        kept_words = tuple(
            word
            for i, word in enumerate(spaced_words(text))
            if i not in removed_positions
        )
        expected[doc_id, removed_positions, kept_words] += 1
    return expected


def make_duplicate_substring_rows():
    rng = random.Random(1)
    source = random_text(rng, 1_200).split()
    footer = random_text(rng, 14)
    edited = [word if i % 40 else "edit" for i, word in enumerate(source)]
    rows = [
        (10, " ".join(source)),
        (11, "\n".join(edited)),
        (12, " ".join(["a", *source[250:262], "b", *source[500:513], "c"])),
        (9, " ".join(source[700:760])),
        (13, " ".join(source[100:130]).upper()),
        (14, f"{random_text(rng, 20)} " * 3),
        *[(doc_id, "la " * 600) for doc_id in (15, 16)],
        *[(doc_id, f"{random_text(rng, 5)} {footer}") for doc_id in range(100, 160)],
        *[(doc_id, " ".join(rng.choices("xy", k=90))) for doc_id in range(200, 230)],
    ]
    rng.shuffle(rows)
    return rows + edge_case_rows()


@pytest.mark.parametrize(
    ("size", "sharding"),
    [(13, {}), (13, {"shard_words": 60, "broadcast_words": 700}), (3, {})],
)
def test_substring_dedup_matches_brute_force(spark, monkeypatch, size, sharding):
    monkeypatch.setattr(passage_routing, "_TEXT_BYTES_AT_ONCE", 20_000)
    docs = documents(spark, make_duplicate_substring_rows(), clashing=True)
    deduplicated_df = remove_repeated_passages(docs, size, **sharding)
    assert_passes_columns_through(docs, deduplicated_df, *ADDED_COLUMNS)

    actual = Counter()
    for row in deduplicated_df.collect():
        removed_positions = [
            i for start, end in row.removed_spans for i in range(start, end)
        ]
        assert (row.n_words, row.n_removed) == (
            len(spaced_words(row.text)),
            len(removed_positions),
        )
        assert all(
            a.end < b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )
        assert removed_positions or row.kept_text == (row.text or "")
        actual[
            row.doc_id, frozenset(removed_positions), tuple(spaced_words(row.kept_text))
        ] += 1
    assert actual == reference_substring_dedup(make_duplicate_substring_rows(), size)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(documents(spark, [])).select(*ADDED_COLUMNS).collect()
        == []
    )

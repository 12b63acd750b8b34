import random
from collections import Counter

import pytest

from cohortkit.llm.line_frequency import apply_quality_rules
from cohortkit.llm.text_statistics import compute_text_statistics
from cohortkit.operators import skew
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    edge_case_rows,
    random_text,
    collect_row_counts,
    spaced_words,
)
from tests.support import override_group_row_limit

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    text, words = text or "", spaced_words(text)
    lines = [line for line in text.split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(7)
    fragments = ["a ", "b ", "é# ", "\n", " \n", "<\U0001f6d2>\r\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(120)
    ] + edge_case_rows()
    half_repeated = " ".join(map(str, [*range(15), *range(45)]))
    rows += [(200, half_repeated), (201, f"{half_repeated} 0 1 2")]
    actual = collect_row_counts(
        compute_text_statistics(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("broadcast_rows", [0, skew.MAX_BROADCAST_ROWS])
def test_removes_only_lines_that_are_frequent_within_their_host(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(8)
    boilerplate = random_text(rng, 60)
    duplicate_text = random_text(rng, 60)
    rows, expected = [], Counter()

    def add_case(doc_id, host, lines, removed_lines=(), kept=True):
        rows.append((doc_id, "\n".join(lines), host))
        clean_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        expected[doc_id, removed_lines, clean_text, kept] += 1

    for doc_id in range(40):
        add_case(
            doc_id,
            "big",
            [f"Page {doc_id} - HOME", random_text(rng, 90), "", "----", boilerplate],
            (0, 4),
        )
    for doc_id in range(40, 44):
        add_case(
            doc_id, None, ["page: home", random_text(rng, 60), "Page  home!"], (0, 2)
        )
        add_case(doc_id + 10, "big", ["rare here", random_text(rng, 60)])
    for doc_id in range(60, 63):
        add_case(doc_id, "small", ["Page home", random_text(rng, 60)])
    for doc_id in range(70, 90):
        add_case(doc_id, "big", [duplicate_text])
    for doc_id in (95, 95, None):
        add_case(doc_id, "big", [boilerplate, "little else"], (0,), kept=False)
    for doc_id, text in edge_case_rows():
        rows.append((doc_id, text, "odd"))
        expected[doc_id, (), text, not reference_metrics(text)[-1]] += 1

    docs = documents(spark, rows, clashing=True)
    with override_group_row_limit(spark, 10):
        result_df = apply_quality_rules(docs, max_documents=3, max_host_share=0.2)
    added_columns = ("removed_lines", "clean_text", "kept")
    assert_passes_columns_through(
        docs, result_df, *METRIC_COLUMNS, *added_columns, "depleted"
    )
    assert collect_row_counts(result_df, "doc_id", *added_columns) == expected


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm.frames import compute_text_slices
from cohortkit.llm.ragged import covering_windows, lengths_to_offsets
from cohortkit.llm.suffix_automaton import SuffixAutomaton
from cohortkit.llm.words import ALPHANUMERIC, LOWER_CASE, VERBATIM, Words
from tests.llm.corpus import ascii_lower, plain_words, spaced_words

TEXTS = st.lists(
    st.none() | st.text("aB1 \n\x0b\x1c,_é\u00a0İ\U0001f6d2", max_size=12), max_size=6
)
SEQUENCES = st.lists(st.text("abc", max_size=14), max_size=5)


def make_words(sequences: list[str]) -> Words:
    return Words(
        pa.array([" ".join(letters) for letters in sequences], pa.string()), VERBATIM
    )


@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    for alphabet, split in [
        (VERBATIM, spaced_words),
        (LOWER_CASE, lambda text: spaced_words(ascii_lower(text))),
        (ALPHANUMERIC, plain_words),
    ]:
        words = Words(column, alphabet)
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        assert words.joined.decode() == "".join(
            f"{w} " for text in texts for w in split(text)
        )


@given(TEXTS)
def test_spans_map_back_to_original_texts(texts):
    words = Words(pa.array(texts, pa.string()), VERBATIM)
    starts = np.arange(len(words))
    expected_ranges = [
        m.span() for text in texts for m in re.finditer(r"[^ \t-\r]+", text or "")
    ]
    assert list(zip(*words.character_ranges(starts, starts + 1))) == expected_ranges

    merged_spans = words.merge(starts[::-1], starts[::-1] + 1)
    assert words.covered(*merged_spans).tolist() == words.counts.tolist()
    outer_whitespace = [
        re.sub(r"(?s)[^ \t-\r](.*[^ \t-\r])?", "", text or "") for text in texts
    ]
    assert (
        words.without(*words.read_spans(words.span_column(*merged_spans))).to_pylist()
        == outer_whitespace
    )


@given(st.lists(st.integers(0, 90), max_size=5))
def test_windows_fully_cover_each_row(lengths):
    counts, starts = covering_windows(np.array(lengths, int), 8, 6)
    for length, row_starts in zip(
        lengths, np.split(starts, lengths_to_offsets(counts)[1:])
    ):
        assert {start + offset for start in row_starts for offset in range(8)} == set(
            range(max(length, 8))
        )


def test_text_slices_partition_input_into_bounded_batches():
    texts = pa.array(["x" * 400] * 20 + ["y" * 9_000, None] + [""] * 30)
    batches = [texts[text_slice] for text_slice in compute_text_slices(texts, 2_000)]
    assert pa.concat_arrays(batches) == texts
    assert all(
        sum(len(text or "") for text in batch.to_pylist()[1:]) < 2_000
        for batch in batches
    )


@settings(max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 6))
def test_matching_statistics_return_longest_matches_in_earlier_texts(
    indexed_texts, query_texts, limit
):
    automaton = SuffixAutomaton.build(
        make_words(indexed_texts), np.arange(len(indexed_texts))
    )
    lengths, _ = automaton.matching_statistics(
        make_words(query_texts), 1, np.full(len(query_texts), limit)
    )
    assert lengths.tolist() == [
        sum(
            any(text[start:end] in earlier for earlier in indexed_texts[:limit])
            for start in range(end)
        )
        for text in query_texts
        for end in range(1, len(text) + 1)
    ]


def test_match_continues_across_lane_boundaries_in_long_text():
    automaton = SuffixAutomaton.build(make_words(["ab" * 350]), np.zeros(1, int))
    lengths, _ = automaton.matching_statistics(make_words(["ab" * 2_000]))
    assert lengths.tolist() == [*range(1, 701), *[699, 700] * 1_650]

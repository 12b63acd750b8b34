import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import settings
from cohortkit.llm.packing import assemble_sequences, tokenize_and_split, pack_best_fit
from tests.llm.corpus import documents, edge_case_rows
from tests.llm.test_token_files import reference_token_ids
from tests.support import make_df


def count_best_fit_bins(lengths, capacity) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_rows, capacity) -> int:
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 100),
        lambda rng: rng.choice([7, 7, rng.randint(20, 70)]),
        lambda rng: 1,
    ],
    ids=["uniform", "one hot length", "tiny"],
)
def test_sequence_count_is_within_one_percent_of_sequential_best_fit(spark, draw):
    rng = random.Random(4)
    lengths = [draw(rng) for _ in range(1_500)]
    chunks_df = make_df(
        spark, [(n, "x", "y") for n in lengths], "length int, offset string, id string"
    )
    packed_rows = pack_best_fit(chunks_df, 100).collect()
    assert Counter((row.length, row.id) for row in packed_rows) == Counter(
        (n, "y") for n in lengths
    )
    assert validate_and_count_sequences(packed_rows, 100) <= 1.01 * count_best_fit_bins(
        lengths, 100
    )


def test_assigns_chunks_longest_first_to_best_fitting_bin(spark):
    chunks_df = make_df(spark, zip([90, 80, 70, 60, 20, 19, 9]), "length int")
    bin_by_length = {
        row.length: row.sequence_id for row in pack_best_fit(chunks_df, 100).collect()
    }
    assert (bin_by_length[20], bin_by_length[19], bin_by_length[9]) == (
        bin_by_length[80],
        bin_by_length[70],
        bin_by_length[90],
    )


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(make_df(spark, zip([0, None, 11, 10]), "length int"), 10)


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer = settings.load_tokenizer(spark, settings.PACKING_TOKENIZER)
    capacity = 64
    rows = [*edge_case_rows(), (1, " a" * 63), (2, " a" * 64), (3, " a" * 127)]
    chunks_df = tokenize_and_split(
        documents(spark, rows, clashing=True), tokenizer, capacity
    )
    packed_df = pack_best_fit(chunks_df, capacity)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(packed_rows, capacity) == len(sequences)

    expected = Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(settings.PACKING_TOKENIZER, text)
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, chunk_index, start, ids[start:end]] += 1

    def read_token_ids(row):
        return tuple(
            np.frombuffer(sequences[row.sequence_id], "<u4", row.length, 4 * row.offset)
        )

    actual = Counter(
        (row.doc_id, row.piece, row.start, read_token_ids(row)) for row in packed_rows
    )
    assert actual == expected
    assert (
        pack_best_fit(
            tokenize_and_split(documents(spark, []), tokenizer, 8), 8
        ).collect()
        == []
    )

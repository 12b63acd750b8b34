import json
import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortkit.llm import settings
from cohortkit.llm.token_files import read_manifest, read_token_files, write_token_files
from cohortkit.llm.token_format import TokenBlock, decode_values, encode_values
from cohortkit.llm.tokenization import FragmentEncoder
from tests.llm.corpus import documents, edge_case_rows, random_text

# Boundary cases for the pre-tokenizer split rules and Unicode normalisation.
EDGE_CASE_FRAGMENTS = [
    *"aZ19 \n\t\r\x0b\x1c\x00.'<=éΣİß\u0301\u0338\x85\u00a0\u2003\u3000 한字\U0001f6d2",
    *("'s", "'ll", "  ", "word", "Яÿ×", "<|endoftext|>", "<|startoftext|>", "<|endof"),
]


@cache
def definition_of(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@cache
def both_encoders(definition: str) -> tuple[Tokenizer, FragmentEncoder]:
    return Tokenizer.from_str(definition), FragmentEncoder(definition)


def reference_token_ids(name: str, text: str | None) -> tuple[int, ...]:
    reference_tokenizer, _ = both_encoders(definition_of(name))
    return (
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        settings.EOS_TOKEN_ID,
    )


def assert_same_token_ids(definition: str, texts: list[str]) -> None:
    reference_tokenizer, encoder = both_encoders(definition)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, actual_ids in zip(texts, np.split(ids, offsets[1:])):
        assert (
            actual_ids.tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    "name", [settings.EXPORT_TOKENIZER, settings.PACKING_TOKENIZER]
)
@examples(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_fragment_encoder_matches_reference_tokenizer(name, texts):
    assert_same_token_ids(definition_of(name), texts)


def test_unsupported_pre_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(definition_of(settings.PACKING_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_token_ids(json.dumps(config), ["one, two.three\nfour", ""])


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 2**16, 2**24]),
        max_size=30,
    )
)
def test_value_encoding_uses_minimal_bytes_and_round_trips(values):
    control, data = encode_values(np.array(values, np.uint32))
    padded = values + [0] * (-len(values) % 4)
    assert len(data) == sum(max(1, (value.bit_length() + 7) // 8) for value in padded)
    assert decode_values(control, data)[0].tolist() == padded


def test_large_token_block_serialization_round_trips():
    ids = np.random.default_rng(0).zipf(1.2, 600_001) % 70_000
    block = TokenBlock(7, pa.array([None, 4]), np.array([1, 600_000]), ids)
    decoded = TokenBlock.from_bytes(b"".join(block.to_parts(np.arange(70_000)[::-1])))
    assert (decoded.start, decoded.doc_ids) == (7, block.doc_ids) and (
        decoded.ids == ids
    ).all()
    with pytest.raises(ValueError, match="not a token file"):
        TokenBlock.from_bytes(b"PAR1")


@pytest.fixture(scope="module")
def tokenizer(spark):
    return settings.load_tokenizer(spark, settings.EXPORT_TOKENIZER)


def test_token_files_contain_all_documents_in_order(spark, tokenizer, tmp_path):
    rng = random.Random(3)
    output_dir = tmp_path / "token files"
    rows = [
        (doc_id, random_text(rng, 20)) for doc_id in rng.sample(range(500), 60)
    ] + edge_case_rows()
    write_token_files(documents(spark, rows, clashing=True), tokenizer, str(output_dir))
    # Simulate a partial file left by a failed task.
    (output_dir / "tokens-0000000000000000-lost.svb").write_bytes(b"TOKSVB01 half")

    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    expected = [
        (doc_id, reference_token_ids(settings.EXPORT_TOKENIZER, text))
        for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(k for k, _ in rows if k is not None),
    ]
    lengths = [len(ids) for _, ids in actual]
    assert [row.n_tokens for row in stored_rows] == lengths
    assert [row.start for row in stored_rows] == np.cumsum([0, *lengths[:-1]]).tolist()

    file_name = read_manifest(spark, str(output_dir)).first().file_name
    _, n_docs, n_ranks = np.fromfile(output_dir / file_name, "<i8", 3, offset=8)
    token_counts = Counter(token for _, ids in expected for token in ids)
    tokens_by_rank = np.fromfile(
        output_dir / file_name, "<u4", n_ranks, offset=32 + 16 * n_docs
    )
    assert tokens_by_rank.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_empty_corpus_round_trips_and_missing_manifest_or_overwrite_raises(
    spark, tokenizer, tmp_path
):
    with pytest.raises(FileNotFoundError, match="manifest"):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), tokenizer, str(tmp_path))

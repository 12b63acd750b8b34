"""Tokenization with the `tokenizers` library, using a cache to avoid re-encoding repeated words.

With the supported pre-tokenizers, tokens never cross certain boundaries, such as the end of a word.
Texts are split at those boundaries and the token ids of each fragment are cached. The result is
identical to encoding whole texts, which is the fallback for any other tokenizer.
"""

import json
import re
import string
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortkit.llm.ragged import build_binary_array, flatten

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 2 << 20

_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 130
_FRAGMENTS_PER_CALL = 1_000

# Tokenizer pipeline steps known to process the two sides of a split point independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_KEEP_MATCHES = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL_PRE_TOKENIZERS = [{**_BYTE_LEVEL, "use_regex": True}]
_WORD_SPLIT_PRE_TOKENIZERS = [
    {**_KEEP_MATCHES, "pattern": {"Regex": _WORD_PATTERN}},
    {**_BYTE_LEVEL, "use_regex": False},
]
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def _build_byte_mask(byte_values) -> bytes:
    return bytes(byte in byte_values for byte in range(256))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_DIGIT_OR_PUNCTUATION = _build_byte_mask(
    (string.digits + string.punctuation).encode()
)
_IS_SPACE_OR_NEWLINE = _build_byte_mask(b" \n")
# Lead bytes of the two- and three-byte UTF-8 ranges that contain no whitespace.
_IS_NON_SPACE_2_BYTE_LEAD = _build_byte_mask(range(0xC3, 0xE0))
_IS_NON_SPACE_3_BYTE_LEAD = _build_byte_mask([0xE0, *range(0xE4, 0xF0)])

# Matches words that the supported steps neither split nor modify, except for case and leading space.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A broadcast tokenizer definition and the EOS token id appended to each document."""

    definition: Broadcast
    end_id: int
    id_limit: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentTokenizer":
        """Load and broadcast a `tokenizers` JSON file, which only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, max_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the per-text offsets."""
        ids, offsets = _get_cached_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class FragmentEncoder:
    """Encodes texts without adding special tokens, using a size-bounded fragment cache."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        self._cuts_are_safe = _cuts_are_safe(config)
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._folds_case = {"type": "Lowercase"} in _steps(config["normalizer"])
        self._drops_space = (
            _steps(config["pre_tokenizer"]) == _WORD_SPLIT_PRE_TOKENIZERS
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._cuts_are_safe:
            is_boundary[:-1] = self._word_ends(content.tobytes())
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = build_binary_array(content, boundaries).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, offsets = flatten(
            self._look_up(distinct).take(fragments.indices), TOKEN_ID_DTYPE
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _word_ends(self, content: bytes) -> np.ndarray:
        """Return a mask of the bytes that start a new fragment.

        These are spaces or newlines after a visible character, and digits or punctuation after a
        letter. Added tokens are never split.
        """
        is_letter, is_digit_or_punct, is_space, is_2_byte_lead, is_3_byte_lead = (
            np.frombuffer(content.translate(byte_mask), bool)
            for byte_mask in (
                _IS_LETTER,
                _IS_DIGIT_OR_PUNCTUATION,
                _IS_SPACE_OR_NEWLINE,
                _IS_NON_SPACE_2_BYTE_LEAD,
                _IS_NON_SPACE_3_BYTE_LEAD,
            )
        )
        is_boundary = np.zeros(len(content), bool)
        for width, is_visible in enumerate(
            (is_letter | is_digit_or_punct, is_2_byte_lead, is_3_byte_lead), start=1
        ):
            is_boundary[width:] |= is_visible[:-width]
        is_boundary &= is_space
        is_boundary[1:] |= is_letter[:-1] & is_digit_or_punct[1:]
        for token in re.finditer(b"|".join(map(re.escape, self._added)), content):
            is_boundary[token.start() + 1 : token.end()] = False
        return is_boundary

    def _look_up(self, fragments: list[bytes]) -> pa.Array:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        results = list(map(self._known.get, fragments))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        uncached = [fragments[i] for i in miss_indices]
        encode = self._encode_fragments if self._cuts_are_safe else self._encode_each
        for i, fragment, ids in zip(miss_indices, uncached, encode(uncached)):
            results[i] = self._known[fragment] = ids
            self._known_bytes += len(fragment) + len(ids) + _BYTES_PER_CACHE_ENTRY
        return pa.array(results, pa.large_binary())

    def _encode_fragments(self, fragments: list[bytes]) -> Iterator[bytes]:
        fast_path_ids = list(map(self._encode_plain_word, fragments))
        fallback_ids = self._encode_together(
            [text for text, ids in zip(fragments, fast_path_ids) if not ids]
        )
        return (ids or next(fallback_ids) for ids in fast_path_ids)

    def _encode_plain_word(self, fragment: bytes) -> bytes | None:
        """Encode a plain word directly with the model, or return None for any other fragment.

        This skips normalization and pre-tokenization, which cost twice as much as the model.
        """
        word = fragment.decode(errors="replace")
        if not _PLAIN_WORD_PATTERN.fullmatch(word):
            return None
        word = word.lower() if self._folds_case else word
        word = word.lstrip() if self._drops_space else word
        tokens = self._model.tokenize(
            word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _encode_each(self, texts: list[bytes]) -> Iterator[bytes]:
        for text in texts:
            batch = [text.decode(errors="replace")]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            yield np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_together(self, fragments: list[bytes]) -> Iterator[bytes]:
        """Encode many fragments per tokenizer call, using a special token as the separator."""
        sep, sep_id = next(iter(self._added.items()))
        for batch_start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[batch_start : batch_start + _FRAGMENTS_PER_CALL]
            (ids,) = self._encode_each([sep.join(batch) + sep])
            sep_positions = np.flatnonzero(np.frombuffer(ids, TOKEN_ID_DTYPE) == sep_id)
            if len(sep_positions) > len(batch):
                sep_positions = sep_positions[
                    np.cumsum([text.count(sep) + 1 for text in batch]) - 1
                ]
            start = 0
            for end in (sep_positions * TOKEN_ID_DTYPE.itemsize).tolist():
                yield ids[start:end]
                start = end + TOKEN_ID_DTYPE.itemsize


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> FragmentEncoder:
    """Return this Python worker's encoder, which is reused across tasks."""
    return FragmentEncoder(definition)


def _steps(stage: dict | None) -> list[dict]:
    """Return a normalizer or pre-tokenizer config (a sequence, one step or None) as a step list."""
    return (
        stage.get("normalizers", stage.get("pretokenizers", [stage])) if stage else []
    )


def _cuts_are_safe(config: dict) -> bool:
    def is_plain_token(token: dict) -> bool:
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        return bool(re.fullmatch(r"<\|\w+\|>", token["content"])) and not any(
            map(token.get, flags)
        )

    return (
        _steps(config["pre_tokenizer"])
        in (_BYTE_LEVEL_PRE_TOKENIZERS, _WORD_SPLIT_PRE_TOKENIZERS)
        and all(step in _LOCAL_NORMALIZERS for step in _steps(config["normalizer"]))
        and bool(config["added_tokens"])
        and all(map(is_plain_token, config["added_tokens"]))
    )

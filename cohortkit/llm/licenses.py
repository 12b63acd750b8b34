"""Fuzzy detection of license notices in free text, tolerant of typos and OCR errors.

A notice that allows `k` edits is split into `k + 1` seeds, so at least one seed must match exactly.
All seeds are searched for in a single Aho-Corasick pass, and only the candidate spans around each
hit are verified with the `regex` library's fuzzy matching.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    length,
    lit,
    sort_array,
    transform,
)

from cohortkit.llm.frames import make_text_udf, with_struct_fields
from cohortkit.llm.ragged import build_struct_array
from cohortkit.llm.words import ALPHANUMERIC, Words

_LICENSE_SCAN_SCHEMA = """
    n_words bigint,
    notices array<struct<
        start: bigint, end: bigint, char_start: bigint, char_end: bigint,
        label: string, phrase: string, edits: int>>"""


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license.

    The words in `exact` must match exactly, since a single edit could name a different license.
    """

    label: str
    phrase: str
    max_edits: int
    exact: tuple[str, ...] = ()


BASE_NOTICES = (
    LicenseNotice("mit", "under the mit license", 2, ("mit",)),
    LicenseNotice("apache-2", "apache license version 2", 2, ("2",)),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
)

NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mit", "spdx license identifier mit", 2, ("mit",)),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2, ("2",)),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by", "creative commons attribution 4 0", 2, ("4",)),
    LicenseNotice("cc0", "cc0 1 0 universal", 1, ("cc0",)),
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add `n_words`, the `notices` found in each text, their distinct `licenses` and a `score`.

    Texts and phrases are normalized to lowercase alphanumeric words joined by single spaces, and
    matched on word boundaries. An edit inserts, deletes or substitutes one byte of the normalized
    text. Each match has a `label`, `phrase` and `edits`, plus half-open offsets in words (`start`,
    `end`) and in code points of the original text (`char_start`, `char_end`). Exact matches are
    always reported; a fuzzy match is dropped if it overlaps a better match of the same phrase.

    `score` is the highest similarity (1 - edits / phrase length) among the matches, or 0 if there
    are none, as for a null or empty text.

    Texts are never truncated. All rows are preserved, including duplicates and rows with a null id,
    and empty input produces empty output. Input columns pass through unless an output column of the
    same name overwrites them.
    """
    notices = tuple(notices)
    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _get_scanner(notices).scan(texts),
        _LICENSE_SCAN_SCHEMA,
    )
    similarities = transform(
        "notices", lambda match: 1 - match.edits / length(match.phrase)
    )
    return with_struct_fields(docs, scan_udf("text")).withColumns(
        {
            "licenses": sort_array(array_distinct("notices.label")),
            "score": coalesce(array_max(similarities), lit(0.0)),
        }
    )


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    notice: int
    edits: int


class _LicenseScanner:
    """Matches notices against normalized text, decoded as Latin-1 so each character is one byte."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = notices
        self._phrases = [_normalize_phrase(notice.phrase) for notice in notices]
        self._seeds = ahocorasick.Automaton()
        self._patterns = []
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            num_seeds = notice.max_edits + 1
            if len(phrase) < num_seeds:
                raise ValueError(
                    f"'{notice.phrase}' is too short for {notice.max_edits} edits"
                )
            for start, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
            fuzzy_patterns = (
                f"(?:{regex.escape(phrase)}){{e<={edits}}}"
                for edits in range(num_seeds)
            )
            self._patterns.append(list(map(regex.compile, fuzzy_patterns)))
        self._seeds.make_automaton()
        self._edits = lru_cache(maxsize=1 << 14)(self._count_edits)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        matches = _select_best_matches(set(self._verified(words)))
        starts, ends, notice_indices, edits = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        char_starts, char_ends = words.character_ranges(starts, ends)
        spans = words.span_column(
            starts,
            ends,
            char_start=char_starts,
            char_end=char_ends,
            label=pa.array([notice.label for notice in self._notices]).take(
                notice_indices
            ),
            phrase=pa.array([notice.phrase for notice in self._notices]).take(
                notice_indices
            ),
            edits=edits,
        )
        return build_struct_array(n_words=words.counts, notices=spans)

    def _verified(self, words: Words) -> Iterator[_NoticeMatch]:
        """Check the word-aligned candidate spans around each seed hit and yield the matches."""
        content = words.joined.decode("latin-1")
        offsets = words.offsets

        def find_nearby_words(offset: int, tolerance: int) -> range:
            return range(
                *offsets.searchsorted([offset - tolerance, offset + tolerance + 1])
            )

        for last_char_idx, seed_entries in self._seeds.iter(content):
            for notice_idx, seed_end in seed_entries:
                tolerance, start = (
                    self._notices[notice_idx].max_edits,
                    last_char_idx + 1 - seed_end,
                )
                end = start + len(self._phrases[notice_idx]) + 1
                for start_word, end_word in product(
                    find_nearby_words(start, tolerance),
                    find_nearby_words(end, tolerance),
                ):
                    if (
                        start_word >= end_word
                        or words.text_of[start_word] != words.text_of[end_word - 1]
                    ):
                        continue
                    edits = self._edits(
                        notice_idx, content[offsets[start_word] : offsets[end_word] - 1]
                    )
                    if edits is not None:
                        yield _NoticeMatch(start_word, end_word, notice_idx, edits)

    def _count_edits(self, notice_idx: int, candidate: str) -> int | None:
        if not set(map(_normalize_phrase, self._notices[notice_idx].exact)) <= set(
            candidate.split(" ")
        ):
            return None
        patterns = enumerate(self._patterns[notice_idx])
        return next(
            (edits for edits, pattern in patterns if pattern.fullmatch(candidate)), None
        )


@lru_cache(maxsize=1)
def _get_scanner(notices: tuple[LicenseNotice, ...]) -> _LicenseScanner:
    return _LicenseScanner(notices)


@lru_cache(maxsize=1024)
def _normalize_phrase(phrase: str) -> str:
    return b" ".join(phrase.encode().translate(ALPHANUMERIC).split()).decode("latin-1")


def _select_best_matches(matches: set[_NoticeMatch]) -> list[_NoticeMatch]:
    """Drop fuzzy matches that overlap a better match of the same phrase, then sort by start."""
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        positions = {
            (match.notice, word_idx) for word_idx in range(match.start, match.end)
        }
        if match.edits == 0 or covered_positions.isdisjoint(positions):
            selected.append(match)
            covered_positions |= positions
    return sorted(selected)

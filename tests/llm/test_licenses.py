import random
from collections import Counter

import pytest

from cohortkit.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    edge_case_rows,
    plain_words,
    random_text,
    collect_row_counts,
)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], i
        for j, right_char in enumerate(right, 1):
            best = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (left_char != right_char)
            )
            diagonal, costs[j] = costs[j], best
    return costs[-1]


def test_seed_filter_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(12)
    notice = LicenseNotice("open", "open to all comers", 3)

    def make_noisy_text() -> str:
        """Return synthetic text containing the notice with a few random edits."""
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 6)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "lox ", k=rng.randint(0, 1)
            )
        return f"{random_text(rng, rng.randint(0, 1))} {''.join(chars)} {random_text(rng, rng.randint(0, 1))}"

    docs = documents(spark, [(doc_id, make_noisy_text()) for doc_id in range(300)])
    for row in scan_licenses(docs, [notice]).collect():
        words = plain_words(row.text)
        ngrams = [
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        ]
        min_distance = min(
            edit_distance(" ".join(ngram), notice.phrase) for ngram in ngrams
        )
        assert [match.edits for match in row.notices] == (
            [min_distance] if min_distance <= 3 else []
        )


def test_notices_have_expected_labels_and_offsets(spark):
    # Synthetic data: misspelt notices, and near matches that refer to other licences.
    expected = {
        "\U0001f6d2 é: UNDER the\nMIT-License.": [("mit", "UNDER the\nMIT-License", 0)],
        "Released undr the MIT Licence": [("mit", "undr the MIT Licence", 2)],
        "under the MPL license": [],
        "Apache License, Version 1.1": [],
        "Apache License, Version 2.0": [("apache-2", "Apache License, Version 2", 0)],
        "CC BY-NC cc by nc, cc by ncx": [
            ("cc-by-nc", "CC BY-NC", 0),
            ("cc-by-nc", "cc by nc", 0),
        ],
        "the GNU Genera1 Pub lic License": [("gpl", "GNU Genera1 Pub lic License", 2)],
        "it ends with under the": [],
        "MIT license begins the next": [],
    }
    docs = documents(spark, enumerate(expected)).coalesce(1)
    for row in scan_licenses(docs).collect():
        actual = [
            (n.label, row.text[n.char_start : n.char_end], n.edits) for n in row.notices
        ]
        assert actual == expected[row.text]
        assert row.licenses == sorted({label for label, _, _ in actual})
        assert row.score == pytest.approx(
            {1: 19 / 21, 6: 24 / 26}.get(row.doc_id, len(actual[:1]))
        )


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    docs = documents(
        spark, [*edge_case_rows(), (1, f"{'x ' * 600_000}cc by nc")], clashing=True
    )
    scanned_df = scan_licenses(docs)
    assert_passes_columns_through(
        docs, scanned_df, "n_words", "notices", "licenses", "score"
    )
    expected = [
        (doc_id, len(plain_words(text)), ()) for doc_id, text in edge_case_rows()
    ]
    actual = collect_row_counts(scanned_df, "doc_id", "n_words", "notices.start")
    assert actual == Counter([*expected, (1, 600_003, (600_000,))])
    assert scan_licenses(documents(spark, [])).collect() == []

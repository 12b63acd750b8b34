"""Small synthetic corpora and simple tokenizers for the brute-force reference implementations."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide, case-insensitively, with the operators' output or temporary columns.
CONFLICTING_COLUMNS = (
    *(
        "n_words",
        "SCORE",
        "predicted",
        "removed_spans",
        "hit_spans",
        "item_ids",
        "pii_spans",
    ),
    *(
        "notices",
        "removed_lines",
        "kept",
        "fingerprint",
        "row_key",
        "_working_0",
        "content",
    ),
    *("start", "length", "shard", "host", "target", "ids", "first", "odd.name"),
)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "té", "sun", "ra", "vo", "ße", "nu", "Di"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, a very long text and word, duplicate rows and ids, and extreme ids."""
    rng = random.Random(5)
    shared_text = random_text(rng, 70)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, f"\ufeff{shared_text}\u00a0x\u2028y \x00 \U0001f6d2 İ\x1f\x85z\n"),
        (905, f"{random_text(rng, 30_000)}\n{shared_text}"),
        (906, "w" * 70_000),
        *[(907, random_text(rng, 60))] * 2,
        (908, shared_text),
        (908, f"{random_text(rng, 20)} {shared_text}"),
        (None, shared_text),
        (None, None),
        (-(2**63), random_text(rng, 15)),
        (2**63 - 1, f"  {shared_text}  "),
    ]


def documents(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    """Build a three-partition DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    full_rows = [
        (doc_id, text, None, (*rest, None)[0], len(text or ""))
        for doc_id, text, *rest in rows
    ]
    docs = make_df(spark, full_rows, DOCUMENT_SCHEMA).coalesce(3)
    return (
        docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of rows, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))


def assert_passes_columns_through(
    docs: DataFrame, result_df: DataFrame, *added_cols: str
) -> None:
    """Assert the result has only the input columns and `added_cols`, which win name collisions."""
    passthrough_cols = [name for name in docs.columns if name.lower() not in added_cols]
    assert sorted(result_df.columns) == sorted([*passthrough_cols, *added_cols])
    assert all(
        result_df.schema[name].dataType == docs.schema[name].dataType
        for name in passthrough_cols
    )

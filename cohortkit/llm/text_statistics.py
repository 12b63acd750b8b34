"""Per-document length, symbol and repetition statistics for heuristic quality filters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, lit, size, split

from cohortkit.llm.frames import make_text_udf, with_struct_fields
from cohortkit.llm.ragged import build_struct_array
from cohortkit.llm.words import VERBATIM, Words, is_code_point_start

SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_REPEAT_WINDOW = 3
_TEXT_STATS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint"
)


def compute_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add text statistics and a quality failure flag. All counts are 0 for a null text.

    - `n_words`: words delimited by ASCII whitespace; `word_chars`: code points in those words.
    - `n_symbols`: characters in `SYMBOLS`.
    - `n_repeat_words`: words covered by trigrams that occur more than once in the text.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` repeated.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    stats_udf = make_text_udf(docs.sparkSession, _measure, _TEXT_STATS_SCHEMA)
    return with_struct_fields(docs, stats_udf("text")).withColumns(
        {
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
            "base_failed": (n_words < min_words)
            | (100 * n_repeated > max_repeat_percent * n_words),
        }
    )


def _measure(texts: pa.Array) -> pa.Array:
    words = Words(texts, VERBATIM)
    text_offsets = words.offsets[words.bounds]

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), text_offsets))

    starts = words.windows(_REPEAT_WINDOW)
    # Salt the hash with the text index so that trigrams are counted separately for each text.
    keys = words.hashes(starts, starts + _REPEAT_WINDOW) + words.text_of[starts].astype(
        np.uint64
    )
    _, inverse, occurrences = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = starts[occurrences[inverse] > 1]
    n_continuation_bytes = count_per_text(
        ~is_code_point_start(np.frombuffer(words.joined, np.uint8))
    )
    return build_struct_array(
        n_words=words.counts,
        word_chars=np.diff(text_offsets) - words.counts - n_continuation_bytes,
        n_symbols=count_per_text(
            np.frombuffer(words.joined.translate(_IS_SYMBOL), bool)
        ),
        n_repeat_words=words.covered(
            *words.merge(repeat_starts, repeat_starts + _REPEAT_WINDOW)
        ),
    )

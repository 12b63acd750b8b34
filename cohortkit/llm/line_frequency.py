"""Boilerplate removal: drop lines that appear in many documents from the same host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortkit.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    bind_once,
    row_key,
    materialize_and_cleanup,
)
from cohortkit.llm.text_statistics import compute_text_statistics
from cohortkit.operators.skew import lookup_join


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    max_host_share: float = 0.001,
    min_kept_letters: int = 50,
    min_kept_share: float = 0.3,
) -> DataFrame:
    """Remove lines that appear in too many documents from the same `host`.

    Lines are normalized to lowercase letters for comparison; lines with no letters are always kept.
    A line is removed if it appears in more than `max_documents` of the host's distinct documents
    and in more than `max_host_share` of them. Identical texts count as one document regardless of
    id, so duplicates do not inflate line frequencies. Rows with a null host form their own group.

    Adds `removed_lines` (zero-based indices), `clean_text` (null for a null text) and `depleted`,
    which is true if lines were removed and the remaining letters fall below `min_kept_letters` or
    below `min_kept_share` of the original count.
    """
    join_key = row_key(host)
    hashed_docs = materialize_and_cleanup(
        docs.select(
            join_key.alias(ROW_KEY),
            xxhash64(host).alias("host"),
            transform(
                transform(_split_lines(), _normalize_line), _line_signature
            ).alias("lines"),
        )
    )
    content_key = col(ROW_KEY)["content"]
    total_letters = aggregate(
        "lines.letters", lit(0), lambda acc, letters: acc + letters
    )
    lines = (
        hashed_docs.withColumn("total", total_letters)
        .select(ROW_KEY, "host", "total", posexplode("lines").alias("number", "each"))
        .select(ROW_KEY, "host", "total", "number", "each.*")
        .filter(col("letters") > 0)
    )

    # Distinct counts run in two stages. The first is also keyed by document, which avoids hot keys.
    host_counts = materialize_and_cleanup(
        hashed_docs.groupBy("host").agg(
            count_distinct(content_key).alias("host_documents")
        )
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct(content_key).alias("documents")
    )
    line_counts = materialize_and_cleanup(
        line_counts.filter(col("documents") > max_documents)
    )
    frequent_lines = (
        lookup_join(line_counts, host_counts, ["host"], "inner", host_counts.count())
        .filter(col("documents") > max_host_share * col("host_documents"))
        .select("host", "line")
    )

    remaining_letters = F.max("total") - F.sum("letters")
    is_depleted = (remaining_letters < min_kept_letters) | (
        remaining_letters < min_kept_share * F.max("total")
    )
    removals = (
        lookup_join(
            lines, frequent_lines, ["host", "line"], "left_semi", line_counts.count()
        )
        .select(ROW_KEY, "total", "number", "letters")
        .distinct()
        .groupBy(ROW_KEY)
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            is_depleted.alias("depleted"),
        )
    )
    return join_on_row_key(
        docs, join_key, materialize_and_cleanup(removals)
    ).withColumns(
        {
            "clean_text": coalesce(_remove_lines(col("removed_lines")), "text"),
            "removed_lines": coalesce("removed_lines", array()),
            "depleted": coalesce("depleted", lit(False)),
        }
    )


def apply_quality_rules(docs: DataFrame, **line_limits) -> DataFrame:
    """Add the columns from `compute_text_statistics` and `remove_frequent_lines`, plus `kept`.

    `kept` is true if the original text passes the base rules and the document is not `depleted`,
    so it is always false for a null or empty text.

    Texts are never truncated. All rows are preserved, including duplicates and rows with a null id,
    and empty input produces empty output. Input columns pass through unless an output column of the
    same name overwrites them.
    """
    annotated = remove_frequent_lines(compute_text_statistics(docs), **line_limits)
    return annotated.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _split_lines() -> Column:
    return split("text", "\n")


def _normalize_line(line: Column) -> Column:
    return lower(regexp_replace(line, r"[^\p{L}\p{M}]+", ""))


def _line_signature(letters: Column) -> Column:
    return struct(xxhash64(letters).alias("line"), length(letters).alias("letters"))


def _remove_lines(line_indices: Column) -> Column:
    """Return the text without the lines at `line_indices`, or null if `line_indices` is null."""

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_indices)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return when(line_indices.isNotNull(), bind_once(_split_lines(), join_kept_lines))

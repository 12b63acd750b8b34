"""Queries that run each corpus operator on the full `documents` table, given `(spark, data_dir)`.

Texts and token ids are reported as digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from cohortkit.llm import settings
from cohortkit.llm.decontamination import find_contamination
from cohortkit.llm.licenses import BASE_NOTICES, scan_licenses
from cohortkit.llm.line_frequency import apply_quality_rules
from cohortkit.llm.packing import tokenize_and_split, pack_best_fit
from cohortkit.llm.pii import BASE_RECOGNIZERS, detect_pii
from cohortkit.llm.quality_classifier import train_quality_classifier
from cohortkit.llm.simhash import find_near_duplicate_groups
from cohortkit.llm.substring_dedup import remove_repeated_passages
from cohortkit.llm.tables import read_corpus_table
from cohortkit.llm.token_files import read_token_files, write_token_files
from cohortkit.llm.toxicity import train_toxicity_classifier
from cohortkit.sources.scratch import new_scratch_path


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words removed as duplicates of earlier documents, and hash the remaining text."""
    deduped = remove_repeated_passages(
        _read_documents(spark, data_dir), settings.MIN_REPEAT_WORDS
    )
    single_spaced = regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = sha2(trim(single_spaced), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = settings.load_tokenizer(spark, settings.EXPORT_TOKENIZER)
    write_token_files(_read_documents(spark, data_dir), tokenizer, output_dir)
    tokens = read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, cards and phone numbers per document, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    annotated = find_contamination(
        _read_documents(spark, data_dir), benchmark, settings.BENCHMARK_WINDOW
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    tokenizer = settings.load_tokenizer(spark, settings.PACKING_TOKENIZER)
    chunks = tokenize_and_split(
        _read_documents(spark, data_dir), tokenizer, settings.SEQUENCE_LENGTH
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(checksummed, settings.SEQUENCE_LENGTH)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir),
        settings.SHINGLE_WORDS,
        settings.MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on four fifths of the labels and score every document."""
    docs = _read_documents(spark, data_dir)
    holdout = settings.TOXICITY_HOLDOUT
    scored = train_toxicity_classifier(
        docs, holdout.training_labels(spark, data_dir)
    ).score(docs)
    return scored.select(
        "doc_id", holdout.contains().alias("held_out"), "score", "predicted"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, reporting exact matches of the base phrases separately."""
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda match: (match.edits == 0) & match.phrase.isin(phrases)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score every document."""
    docs = _read_documents(spark, data_dir)
    holdout = settings.QUALITY_HOLDOUT
    scored = train_quality_classifier(
        docs, holdout.training_labels(spark, data_dir)
    ).score(docs)
    return scored.select(
        "doc_id", holdout.contains().alias("held_out"), "score", "predicted"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")

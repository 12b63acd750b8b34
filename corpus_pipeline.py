"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage maps `(spark, docs, sf_dir)` to a DataFrame; `sf_dir` is the folder with the `documents`,
`labels` and `benchmark` tables. Every stage except the last returns the `documents` columns and
drops any others. Nulls pass through unless a stage documents otherwise, texts are never truncated,
and empty input produces empty output.

Usage: `spark-submit corpus_pipeline.py <input tables folder> <new output folder>`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from cohortkit.llm import settings
from cohortkit.llm.decontamination import remove_contamination
from cohortkit.llm.packing import assemble_sequences, tokenize_and_split, pack_best_fit
from cohortkit.llm.pii import redact_pii
from cohortkit.llm.quality_classifier import train_quality_classifier
from cohortkit.llm.simhash import drop_near_duplicates
from cohortkit.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from cohortkit.session import build_session
from cohortkit.sources.scratch import new_scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all null or blank texts.

    The model is trained on the labeled `documents` table, so `docs` does not need labels.
    Duplicate rows and rows with a null id are scored like any other row.
    """
    docs = _select_document_columns(docs)
    labels = settings.QUALITY_HOLDOUT.training_labels(spark, sf_dir)
    model = train_quality_classifier(
        read_corpus_table(spark, sf_dir, "documents"), labels
    )
    return model.score(docs).filter(col("predicted") == 1).select(*docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate, keeping the row with the smallest id (nulls last) per near-duplicate group.

    Exact duplicates belong to the same group, as do all texts with no words.
    """
    return drop_near_duplicates(
        _select_document_columns(docs),
        settings.SHINGLE_WORDS,
        settings.MAX_HAMMING_DISTANCE,
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop heavily contaminated documents.

    A document is also dropped if the text left after removal forms a new benchmark match.
    """
    docs = _select_document_columns(docs)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    cleaned_df = remove_contamination(docs, benchmark, window=settings.BENCHMARK_WINDOW)
    return _replace_text(cleaned_df, "clean_text").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped."""
    docs = _select_document_columns(docs)
    return _replace_text(redact_pii(docs), "redacted_text").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, `sequence_id` and `offset`.

    All rows are packed, including duplicates. A null text produces only the EOS token.
    """
    tokenizer = settings.load_tokenizer(spark, settings.PACKING_TOKENIZER)
    chunks_df = tokenize_and_split(docs, tokenizer, settings.SEQUENCE_LENGTH)
    return pack_best_fit(
        chunks_df.withColumn("ids_crc32", crc32("ids")), settings.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch folder."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, df, sf_dir).write.parquet(path)
        df = spark.read.parquet(path)
    return df


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and store its packed sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the Parquet table of sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def _replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Overwrite `text` with `new_text_col`, recomputing `n_chars` where the text changed."""
    if "n_chars" in docs.columns:
        is_unchanged = col(new_text_col).eqNullSafe(col("text"))
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length(new_text_col))
        docs = docs.withColumn("n_chars", n_chars)
    return docs.withColumn("text", col(new_text_col))


if __name__ == "__main__":
    main()

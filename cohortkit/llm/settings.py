"""Settings for the standard corpus queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from cohortkit.llm.tables import Holdout
from cohortkit.llm.tokenization import DocumentTokenizer

MIN_REPEAT_WORDS = 13
BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

EXPORT_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"

TOXICITY_HOLDOUT = Holdout(folds=5, fold=0)
QUALITY_HOLDOUT = Holdout(folds=3, fold=1)


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> DocumentTokenizer:
    """Load a tokenizer file from `folder`, defaulting to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return DocumentTokenizer.load(spark, str(Path(folder) / name), EOS_TOKEN_ID)

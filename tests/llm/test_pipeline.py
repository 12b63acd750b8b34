import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cohortkit.llm import settings
from cohortkit.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_row_counts,
    spaced_words,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA, QUESTION
from tests.llm.test_token_files import reference_token_ids
from tests.support import make_df

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write input tables with one case per stage; return their directory and the expected texts."""
    rng = random.Random(16)
    input_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = {doc_id: random_text(rng, 60 + 9 * doc_id) for doc_id in range(60)}
    low_quality_texts = {
        doc_id: "!! ".join(random_text(rng, 80).upper().split())
        for doc_id in range(60, 90)
    }
    # The email address is synthetic.
    injected_texts = {
        1: f"{clean_texts[1]} {QUESTION}",
        2: f"ka@example.org {clean_texts[2]}",
        90: clean_texts[3] + "\n",
    }
    labels = [(doc_id, int(doc_id in clean_texts), 0) for doc_id in range(5, 85)]
    tables = {
        "documents": documents(
            spark,
            [*(clean_texts | low_quality_texts | injected_texts).items(), (91, None)],
        ),
        "labels": make_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": make_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir), clean_texts | {
        1: f"{clean_texts[1]} ?",
        2: f"[EMAIL] {clean_texts[2]}",
    }


def test_pipeline_applies_every_stage(spark, corpus, tmp_path):
    input_dir, expected_texts = corpus
    corpus_pipeline.main([input_dir, f"{tmp_path}/sequences"])
    actual = Counter()
    for row in spark.read.parquet(f"{tmp_path}/sequences").collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert sum(row.lengths) == len(ids) <= settings.SEQUENCE_LENGTH
        actual.update(
            zip(row.doc_ids, map(tuple, np.split(ids, np.cumsum(row.lengths))))
        )

    expected = Counter()
    sequence_length = settings.SEQUENCE_LENGTH
    for doc_id, text in expected_texts.items():
        ids = reference_token_ids(settings.PACKING_TOKENIZER, text)
        expected.update(
            (doc_id, ids[:end][-sequence_length:])
            for end in range(len(ids), 0, -sequence_length)
        )
    assert actual == expected


def filter_by_min_words(rows: Counter, min_words: int) -> Counter:
    return Counter(
        row for row in rows.elements() if len(spaced_words(row[1])) >= min_words
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_handles_edge_cases_and_returns_document_schema(spark, corpus, name):
    docs = documents(spark, edge_case_rows(), clashing=True)
    result_df = STAGES[name](spark, docs, corpus[0])
    assert result_df.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    input_rows, output_rows = (
        collect_row_counts(df, *DOCUMENT_COLUMNS) for df in (docs, result_df)
    )
    if name == "quality_classifier":
        assert (
            filter_by_min_words(input_rows, 50)
            <= output_rows
            <= filter_by_min_words(input_rows, 1)
        )
    elif name == "simhash_near_dedup":
        assert output_rows < input_rows and set(output_rows.values()) == {1}
    else:
        assert output_rows == input_rows


def test_empty_input_passes_through_all_stages(spark, corpus):
    df = documents(spark, [])
    for stage in STAGES.values():
        df = stage(spark, df, corpus[0])
    assert df.select("doc_id", "sequence_id").collect() == []

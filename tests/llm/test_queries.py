"""Test the corpus queries on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit.llm import plain_sql, queries, settings
from cohortkit.llm.licenses import BASE_NOTICES
from tests.llm.corpus import plain_words
from tests.llm.test_packing import validate_and_count_sequences, count_best_fit_bins
from tests.llm.test_pii import REFERENCE_RULES, reference_spans
from tests.llm.test_simhash import reference_groups
from tests.llm.test_token_files import reference_token_ids
from tests.support import (
    assert_same_table,
    collect_by_key,
    dirty_data_dir,
    pairwise_auc,
    rows_of,
)


def column_by_id(table_name: str, column: str) -> dict:
    table = pq.read_table(f"{dirty_data_dir()}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts():
    return column_by_id("documents", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, plain_sql.SUBSTRING_DEDUP_SQL),
        (queries.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.quality_rules, plain_sql.QUALITY_RULES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{dirty_data_dir()}/{table}.parquet'"
            )
        assert_same_table(
            query(spark, dirty_data_dir()).toArrow(), pa.table(connection.sql(sql))
        )


def test_token_files(spark, texts):
    expected, start = Counter(), 0
    for doc_id, text in texts.items():
        ids = reference_token_ids(settings.EXPORT_TOKENIZER, text)
        expected[doc_id, start, len(ids), checksum(ids)] += 1
        start += len(ids)
    assert rows_of(queries.token_files(spark, dirty_data_dir())) == expected


def test_personal_data(spark, texts):
    rows = queries.personal_data(spark, dirty_data_dir()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_best_fit_packing(spark, texts):
    token_ids = {
        doc_id: reference_token_ids(settings.PACKING_TOKENIZER, text)
        for doc_id, text in texts.items()
    }
    chunks = queries.best_fit_packing(spark, dirty_data_dir()).collect()
    lengths = [row.length for row in chunks]
    assert sum(lengths) == sum(map(len, token_ids.values()))
    for row in chunks:
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    assert validate_and_count_sequences(chunks, 1024) <= 1.01 * count_best_fit_bins(
        lengths, 1024
    )


def test_simhash_groups(spark, texts):
    groups = reference_groups(texts.items())
    expected = Counter(
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    )
    assert rows_of(queries.simhash_groups(spark, dirty_data_dir())) == expected


def test_license_notices(spark, texts):
    rows = queries.license_notices(spark, dirty_data_dir()).collect()
    assert len(rows) == len(texts) and any("gpl" in row.labels for row in rows)
    for row in rows:
        words = plain_words(texts[row.doc_id])
        label_by_start = {
            start: notice.label
            for notice in BASE_NOTICES
            for start in range(len(words))
            if " ".join(words[start : start + notice.phrase.count(" ") + 1])
            == notice.phrase
        }
        first_start = min(label_by_start, default=None)
        last_start = max(label_by_start, default=None)
        labels = sorted(set(label_by_start.values()))
        assert row[1:6] == (
            len(words),
            len(label_by_start),
            first_start,
            last_start,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_classifier_auc_and_accuracy_on_held_out_labels(
    spark, texts, query, label, folds, fold
):
    predictions = collect_by_key(
        query(spark, dirty_data_dir()), "doc_id", "held_out", "score"
    )
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in texts
    }
    assert {
        doc_id: is_held_out for doc_id, (is_held_out, _) in predictions.items()
    } == held_out
    labels = column_by_id("labels", label)
    eval_ids = [
        doc_id
        for doc_id in texts
        if held_out[doc_id] and texts[doc_id] and labels.get(doc_id) is not None
    ]
    targets, scores = np.array(
        [(labels[doc_id], predictions[doc_id][1]) for doc_id in eval_ids]
    ).T
    assert pairwise_auc(targets, scores) >= 0.9
    assert np.mean((scores >= 0.5) == targets) >= 0.94

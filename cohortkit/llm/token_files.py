"""Write and read a corpus as binary files of token ids, sorted by `doc_id`.

The output directory contains the files (see `token_format`) and a `manifest` table listing them.
Each task attempt writes to unique file names, and the manifest is committed last. Files from failed
attempts are therefore never listed, and an interrupted job is safe to rerun.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from cohortkit.llm.frames import (
    map_batches,
    materialize_and_cleanup,
    slice_batches,
    compute_text_slices,
)
from cohortkit.llm.ragged import build_binary_array, flatten, lengths_to_offsets
from cohortkit.llm.token_format import TokenBlock
from cohortkit.llm.tokenization import ENCODE_BATCH_BYTES, DocumentTokenizer
from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.files import Location
from cohortkit.sources.scratch import scratch_scope
from cohortkit.sources.stored import StoredTable

_MANIFEST_SCHEMA = "file_name string, start bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
_OUTPUT_BATCH_SIZE = 4 << 20
_SUBTOTALS = 16


def write_token_files(
    docs: DataFrame, tokenizer: DocumentTokenizer, output_dir: str
) -> None:
    """Tokenize each text, append the EOS token and write the token ids to `output_dir`.

    Rows are sorted by `doc_id`, nulls first, with ties broken by a hash of the text. Duplicate rows
    are kept. A null or empty text produces only the EOS token. Documents are never split across
    files, other columns are not stored, and empty input produces an empty manifest.

    Raises `FileExistsError` if the directory already has a manifest.
    """
    target = Location(docs.sparkSession, output_dir)
    manifest = StoredTable(docs.sparkSession, f"{output_dir}/manifest")
    if manifest.exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    uri = target.uri()
    id_dtype = np.min_scalar_type(tokenizer.id_limit - 1)

    with scratch_scope():
        encoded = materialize_and_cleanup(
            _encode_in_order(docs, tokenizer, id_dtype), "zstd"
        )
        summaries = encoded.filter(col("counts").isNotNull())
        rank_to_id = _rank_ids_by_frequency(summaries, tokenizer)
        range_offsets = _compute_range_offsets(summaries)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            fs, path = _resolve_filesystem(uri)
            fs.create_dir(path)
            for block in _iter_contiguous_blocks(batches, range_offsets, id_dtype):
                name = f"tokens-{block.start:016d}-{uuid4().hex[:12]}.svb"
                with fs.open_output_stream(f"{path}/{name}") as file:
                    size = sum(map(file.write, block.to_parts(rank_to_id)))
                yield {
                    "file_name": [name],
                    "start": [block.start],
                    "n_documents": [len(block.lengths)],
                    "n_tokens": [len(block.ids)],
                    "n_bytes": [size],
                }

        documents = encoded.filter(col("ids").isNotNull()).drop("counts")
        manifest.replace(map_batches(documents, write_partition, _MANIFEST_SCHEMA))


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per file: `file_name`, `start`, `n_documents`, `n_tokens` and `n_bytes`."""
    return StoredTable(spark, f"{input_dir}/manifest").read()


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the corpus. `ids` contains its token ids as
    little-endian unsigned 32-bit integers.
    """
    uri = Location(spark, input_dir).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, path = _resolve_filesystem(uri)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with fs.open_input_file(f"{path}/{name}") as file:
                block = TokenBlock.from_bytes(file.read())
            offsets = lengths_to_offsets(block.lengths)
            ids = build_binary_array(block.ids, offsets)
            for chunk in compute_text_slices(ids, _OUTPUT_BATCH_SIZE):
                yield {
                    "doc_id": block.doc_ids[chunk],
                    "start": block.start + offsets[chunk],
                    "n_tokens": block.lengths[chunk],
                    "ids": ids[chunk],
                }

    file_names = (
        read_manifest(spark, input_dir)
        .select("file_name")
        .repartition(get_shuffle_partitions(spark))
    )
    return map_batches(
        file_names,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _encode_in_order(
    docs: DataFrame, tokenizer: DocumentTokenizer, id_dtype: np.dtype
) -> DataFrame:
    """Range-partition, sort and tokenize the documents.

    `range` is the partition id and `position` is the token offset within that partition. Each
    partition ends with a summary row that has its total token count in `position` and the frequency
    of each token id in `counts`.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        position = 0
        counts = np.zeros(tokenizer.id_limit, np.int64)
        for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            counts += np.bincount(ids, minlength=len(counts))
            yield {
                "doc_id": batch["doc_id"],
                "position": position + offsets[:-1],
                "ids": build_binary_array(ids.astype(id_dtype), offsets),
            }
            position += len(ids)
        yield {"position": [position], "counts": [counts.tobytes()]}

    sort_keys = "doc_id", xxhash64("text")
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "doc_id bigint, position bigint, ids binary, counts binary"
    return map_batches(sorted_docs, encode_partition, schema).withColumn(
        "range", spark_partition_id()
    )


def _rank_ids_by_frequency(
    summaries: DataFrame, tokenizer: DocumentTokenizer
) -> np.ndarray:
    """Return the observed token ids by descending frequency, breaking ties by ascending id."""

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(tokenizer.id_limit, np.int64)
        for batch in batches:
            counts += (
                flatten(batch["counts"], np.int64)[0]
                .reshape(-1, len(counts))
                .sum(axis=0)
            )
        return counts

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        yield {"counts": [sum_counts(batches).tobytes()]}

    repartitioned = summaries.select("counts").repartition(_SUBTOTALS)
    counts = sum_counts(
        map_batches(repartitioned, sum_partition, "counts binary")
        .toArrow()
        .to_batches()
    )
    return np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]


def _compute_range_offsets(summaries: DataFrame) -> np.ndarray:
    """Return the global token offset of each range. There is one range per shuffle partition."""
    totals = dict(summaries.select("range", "position").collect())
    return lengths_to_offsets(
        [totals.get(range_id, 0) for range_id in range(max(totals, default=0))]
    )


def _iter_contiguous_blocks(
    batches: Iterator[pa.RecordBatch], range_offsets: np.ndarray, id_dtype: np.dtype
) -> Iterator[TokenBlock]:
    """Split each batch into blocks of documents with contiguous global token offsets."""
    for batch in batches:
        ids, offsets = flatten(batch["ids"], id_dtype)
        starts = range_offsets[batch["range"].to_numpy()] + batch["position"].to_numpy()
        split_points = np.flatnonzero(np.diff(starts - offsets[:-1])) + 1
        for first, end in pairwise([0, *split_points.tolist(), len(batch)]):
            lengths = np.diff(offsets[first : end + 1])
            block_ids = ids[offsets[first] : offsets[end]]
            yield TokenBlock(
                int(starts[first]), batch["doc_id"][first:end], lengths, block_ids
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's `s3a` scheme to `s3`."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

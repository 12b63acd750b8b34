"""Token file format: frequency ranks encoded with Stream VByte (Lemire, Kurz and Rupp, 2018).

Each token id is replaced by its frequency rank in the corpus, so the most frequent tokens get the
smallest values. A rank takes one to four bytes. The byte lengths are stored separately from the
data, two bits each, so a lookup table indexed by control byte decodes four ranks at a time.

A file is a plain sequence of little-endian arrays and can be read with NumPy alone:

    "TOKSVB01"
    int64[3]         global token offset, number of documents, number of ranks
    int64[documents] doc_id
    int64[documents] token count per document
    uint32[ranks]    rank-to-id lookup table
    bool[documents]  null mask for doc_id
    uint8[]          one control byte per four tokens, followed by the data bytes
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MAGIC = b"TOKSVB01"
_VALUE_BATCH_SIZE = 1 << 18

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_WIDTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3) + 1
# For each control byte, a mask of the stored bytes among the 16 bytes of its four values.
_STORED_BYTE_MASKS = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes, padding the input to a multiple of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_values(
    control: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode four values per control byte and return them with the unconsumed data bytes."""
    byte_indices = np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    values = np.zeros(len(control) * 16, np.uint8)
    values[byte_indices] = data[: len(byte_indices)]
    return values.view("<u4"), data[len(byte_indices) :]


@dataclass(frozen=True)
class TokenBlock:
    """The contents of one file: consecutive documents beginning at global token offset `start`."""

    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def to_parts(self, rank_to_id: np.ndarray) -> Iterator[bytes]:
        """Serialize the block, yielding the file contents in chunks."""
        id_to_rank = np.zeros(int(rank_to_id.max()) + 1, "<u4")
        id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
        yield _MAGIC + np.array(
            [self.start, len(self.lengths), len(rank_to_id)], "<i8"
        ).tobytes()
        yield self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
        yield self.lengths.astype("<i8").tobytes()
        yield rank_to_id.astype("<u4").tobytes()
        yield self.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()

        encoded_batches = [
            encode_values(
                id_to_rank.take(self.ids[batch_start : batch_start + _VALUE_BATCH_SIZE])
            )
            for batch_start in range(0, len(self.ids), _VALUE_BATCH_SIZE)
        ]
        yield from (control.tobytes() for control, _ in encoded_batches)
        yield from (data.tobytes() for _, data in encoded_batches)

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenBlock":
        if not content.startswith(_MAGIC):
            raise ValueError("This is not a token file")
        position = len(_MAGIC)

        def read_array(dtype: str, count: int) -> np.ndarray:
            nonlocal position
            values = np.frombuffer(content, dtype, count, position)
            position += values.nbytes
            return values

        start, n_documents, n_ranks = read_array("<i8", 3).tolist()
        doc_ids, lengths = read_array("<i8", n_documents), read_array(
            "<i8", n_documents
        )
        rank_to_id, is_null = read_array("<u4", n_ranks), read_array("?", n_documents)
        n_tokens = int(lengths.sum())
        control, data = read_array("u1", -(-n_tokens // 4)), read_array("u1", -1)

        ids = np.empty(len(control) * 4, "<u4")
        for batch_start in range(0, len(ids), _VALUE_BATCH_SIZE):
            batch_end = batch_start + _VALUE_BATCH_SIZE
            values, data = decode_values(
                control[batch_start // 4 : batch_end // 4], data
            )
            ids[batch_start:batch_end] = rank_to_id.take(values)
        return cls(start, pa.array(doc_ids, mask=is_null), lengths, ids[:n_tokens])

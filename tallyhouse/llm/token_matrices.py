"""Writing a corpus as matrices of token ids that a trainer loads as they are.

Documents are dealt into blocks by a hash, which also mixes the sources. Each block is encoded and
packed by best fit decreasing, so the texts are shuffled once and the ids never. A block has the
corpus's mix of lengths and fills a thousand sequences or more, so packing blocks apart costs about
one sequence in a thousand.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.llm.best_fit import best_fit_decreasing
from tallyhouse.llm.blocks import BLOCK_BYTES, Blocks, estimate_corpus_bytes
from tallyhouse.llm.tasks import Columns, rows_to_columns, to_list_array, map_batches
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.tokens import Pieces, Vocabulary

_MATRIX_SCHEMA = (
    "matrix int, input_ids binary, position_ids binary, cu_seqlens array<array<int>>, "
    "doc_ids array<array<long>>, starts array<array<long>>"
)
_SEGMENT_SCHEMA = "doc_id long, start long, length long, matrix_id long, row int, offset int, ids binary"
# Small row groups keep the memory of writers and readers low, although each value is large.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
}


def build_token_matrices(
    documents: DataFrame,
    tokenizer_path: str,
    end_token: str = "<|endoftext|>",
    sequence_length: int = 2048,
    matrix_rows: int = 32,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack all documents into matrices of up to ``matrix_rows`` sequences.

    A document is its ids and the end token; special strings inside a text are ordinary text. Only
    a document longer than a sequence is cut, without loss. Each row of the result has:

    * ``matrix_id``;
    * ``input_ids`` and ``position_ids``, each the content of a ``.npy`` file. Positions restart at
      0 with every segment. Sequences are padded with the end token at position 0;
    * for each sequence ``cu_seqlens``, the cumulative lengths of its segments from 0 up to the
      padding, and the segments' ``doc_ids`` and ``starts`` within their documents.

    A null or empty text is the end token alone. Every row is packed, whether its id is null or
    repeated, and equal lengths go in the order of id and text. Other columns are ignored, and no
    rows give no matrices.
    """
    vocabulary = Vocabulary.read(documents.sparkSession, tokenizer_path)
    end_id = vocabulary.token_id(end_token)
    if end_id is None:
        raise ValueError(f"{tokenizer_path} has no token {end_token}")
    packer = _Packer(vocabulary, end_id, sequence_length, matrix_rows)
    # Blocks shape the result here, so their number must not depend on the session.
    blocks = Blocks(documents, estimate_corpus_bytes(documents) // block_bytes + 1)
    matrices = blocks.map(packer.pack, _MATRIX_SCHEMA)
    matrix_id = shiftleft(col("block").cast("long"), 32) + col("matrix")
    return matrices.select(matrix_id.alias("matrix_id"), "*").drop("block", "matrix")


def write_matrices(matrices: DataFrame, path: str) -> DataFrame:
    """Write matrices as Parquet files to a new folder, and return what is stored there."""
    matrices.write.options(**_PARQUET_OPTIONS).parquet(path)
    return matrices.sparkSession.read.schema(matrices.schema).parquet(path)


def unpack_segments(matrices: DataFrame) -> DataFrame:
    """A row per segment: where it is from, where it lies, and its ids in the matrix's type."""
    return map_batches(matrices.drop("position_ids"), _unpack, _SEGMENT_SCHEMA)


@dataclass(frozen=True)
class _Packer:
    vocabulary: Vocabulary
    end_id: int
    width: int
    height: int

    def pack(self, block: pa.Table) -> Columns:
        encoder = self.vocabulary.encoder(specials_as_text=True)
        pieces = Pieces.of(Texts.of(block["text"]), encoder, self.end_id, self.width)
        rows, offsets = best_fit_decreasing(pieces.lengths, self.width)
        ends = offsets + pieces.lengths

        ids = np.full((rows.max() + 1, self.width), self.end_id, pieces.ids.dtype)
        counting = np.arange(
            self.width, dtype="<u2" if self.width <= 1 << 16 else "<u4"
        )
        positions = np.zeros(ids.shape, counting.dtype)
        for row, offset, end, first in zip(rows, offsets, ends, pieces.bounds):
            ids[row, offset:end] = pieces.ids[first : first + end - offset]
            positions[row, offset:end] = counting[: end - offset]

        order = np.lexsort((offsets, rows))
        sequences = run_offsets(rows[order])
        cumulative = np.insert(ends[order], sequences[:-1], 0)
        doc_ids = block["doc_id"].combine_chunks().take(pieces.document[order])
        cuts = np.append(np.arange(0, len(ids), self.height), len(ids))
        return {
            "matrix": np.arange(len(cuts) - 1),
            "input_ids": [
                _to_npy_bytes(matrix) for matrix in np.split(ids, cuts[1:-1])
            ],
            "position_ids": [
                _to_npy_bytes(matrix) for matrix in np.split(positions, cuts[1:-1])
            ],
            "cu_seqlens": to_list_array(
                to_list_array(cumulative, sequences + np.arange(len(sequences))), cuts
            ),
            "doc_ids": to_list_array(to_list_array(doc_ids, sequences), cuts),
            "starts": to_list_array(
                to_list_array(pieces.number[order] * self.width, sequences), cuts
            ),
        }


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    content = io.BytesIO()
    np.save(content, matrix)
    return content.getvalue()


def _unpack(matrices: pa.RecordBatch) -> Columns:
    segments = []
    for matrix in matrices.to_pylist():
        ids = np.load(io.BytesIO(matrix["input_ids"]))
        for row, bounds in enumerate(matrix["cu_seqlens"]):
            origins = zip(matrix["doc_ids"][row], matrix["starts"][row])
            for origin, first, end in zip(origins, bounds, bounds[1:]):
                place = matrix["matrix_id"], row, first
                segments.append(
                    (*origin, end - first, *place, ids[row, first:end].tobytes())
                )
    return rows_to_columns(segments, _SEGMENT_SCHEMA)

"""Line-level deduplication of long lines shared by many documents, using a :class:`LineIndex`."""

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.blocks import select_id_and_text
from tallyhouse.llm.corpus import wrap_with_row_key, row_key
from tallyhouse.llm.line_index import LineIndex
from tallyhouse.llm.tasks import Columns, rows_to_columns, map_batches
from tallyhouse.llm.texts import to_utf8_bytes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, new_scratch_path

_LINE_SCHEMA = "doc_id long, row_key string, line_hash binary, numbers array<int>"


def dedup_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Deduplicate lines that occur in at least ``min_documents`` documents.

    Each such line is retained only in the document with the largest id. Text is split on line
    feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. Lines with
    fewer than ``min_chars`` code points after trimming are never dropped. Returns the input with
    the cleaned ``text``, ``n_lines`` (before deduplication) and ``n_dropped``. The corpus is added
    to a new index in ``batches`` batches by descending id; batching does not affect the result.

    Null or empty text counts as one empty line and is left unchanged. Text is never truncated.
    Every row counts as a document; rows tied for the largest id all retain the line, and null ids
    sort lowest. Other columns pass through unless an added column has the same name. Empty input
    produces empty output.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), min_documents)
    line_hashes = materialize(hash_document_lines(documents, min_chars), "lines")
    boundaries = line_hashes.approxQuantile(
        "doc_id", [n / batches for n in range(1, batches + 1)], 0.01
    )[:-1]
    batch_col = sum(
        (when(col("doc_id") > bound, 0).otherwise(1) for bound in boundaries), lit(0)
    )
    for batch_id in range(len(boundaries) + 1):
        index.add(f"batch-{batch_id}", line_hashes.filter(batch_col == batch_id))
    return drop_frequent_lines(documents, line_hashes, index)


def hash_document_lines(documents: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return one row per document and distinct line of at least ``min_chars`` code points.

    ``line_hash`` is the line's 128-bit hash, and ``numbers`` lists its zero-based line numbers.
    """
    keyed_docs = select_id_and_text(documents).select("doc_id", row_key(), "text")
    return map_batches(keyed_docs, partial(_hash_lines, min_chars), _LINE_SCHEMA)


def drop_frequent_lines(
    documents: DataFrame, line_hashes: DataFrame, index: LineIndex
) -> DataFrame:
    """Deduplicate the lines that are frequent across all batches indexed so far.

    ``line_hashes`` is the output of :func:`hash_document_lines` for ``documents``.
    """
    is_duplicate = ~col("doc_id").eqNullSafe(col("keeper"))
    frequent_lines = materialize(index.frequent(), "frequent-lines")
    duplicates = lookup_join(
        line_hashes, frequent_lines, ["line_hash"], "inner", is_duplicate, "row_key"
    )
    lines_to_drop = duplicates.groupBy("row_key").agg(
        flatten(collect_set("numbers")).alias("dropped")
    )

    # Wrap the split in a generator so it is evaluated once rather than on every element access.
    split_lines = explode(array(split(col("row.text").cast("string"), "\n"))).alias(
        "lines"
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    output_columns = {
        "text": when(col("dropped").isNull(), col("row.text")).otherwise(cleaned_text),
        "n_lines": greatest(size("lines"), lit(1)).cast("long"),
        "n_dropped": greatest(size("dropped"), lit(0)).cast("long"),
    }
    cleaned_row = col("row")
    for name, column in output_columns.items():
        cleaned_row = cleaned_row.withField(name, column)
    joined = (
        wrap_with_row_key(documents)
        .join(lines_to_drop, "row_key", "left")
        .select("row", "dropped", split_lines)
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")


def _hash_lines(min_chars: int, piece: pa.RecordBatch) -> Columns:
    rows = []
    keys = zip(piece["doc_id"].to_pylist(), piece["row_key"].to_pylist())
    for (doc_id, key), text in zip(keys, to_utf8_bytes(piece["text"])):
        line_numbers_by_hash = defaultdict(list)
        for line_number, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(line) >= 4 * min_chars
                or len(line.decode(errors="replace")) >= min_chars
            ):
                line_numbers_by_hash[xxh3_128_digest(line)].append(line_number)
        rows += [(doc_id, key, *entry) for entry in line_numbers_by_hash.items()]
    return rows_to_columns(rows, _LINE_SCHEMA)

"""Helpers for running Arrow UDFs in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

# Maps each output column name to its values: a list, a NumPy array or an Arrow array.
Columns = Mapping[str, object]

_BATCH_BYTES = 2 << 20
_PACKAGE_DIR = Path(__file__).parents[1]
_package_shipped_to = WeakSet()
_ship_package_lock = Lock()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passing its rows in order as batches of about 2 MB."""
    spark_schema, arrow_schema = _prepare_arrow_udf(rows.sparkSession, schema)

    def process_partition(batches):
        for columns in func(_split_batches(batches)):
            yield from _table(columns, arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, spark_schema)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of ``rows``."""
    return map_partitions(rows, lambda batches: map(func, batches), schema)


def add_columns(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Append the columns computed by ``func``, replacing existing columns of the same name."""
    added_schema, arrow_schema = _prepare_arrow_udf(rows.sparkSession, schema)
    passthrough_idx = [
        i
        for i, name in enumerate(rows.columns)
        if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        [*(rows.schema[i] for i in passthrough_idx), *added_schema]
    )

    def process_partition(batches):
        for batch in _split_batches(batches):
            columns = [
                *batch.select(passthrough_idx).columns,
                *_table(func(batch), arrow_schema).columns,
            ]
            yield from pa.table(columns, names=output_schema.names).to_batches()

    return rows.mapInArrow(process_partition, output_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
    right_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size.

    If ``right_df`` is given, cogroup with it using left join semantics and pass its matching group
    as a second table.
    """
    spark_schema, arrow_schema = _prepare_arrow_udf(rows.sparkSession, schema)
    groups = rows.groupBy(*keys)

    def process_group(group: pa.Table) -> pa.Table:
        return _table(func(group), arrow_schema)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            _table(func(left, right), arrow_schema)
            if len(left)
            else arrow_schema.empty_table()
        )

    if right_df is None:
        return groups.applyInArrow(process_group, spark_schema)
    return groups.cogroup(right_df.groupBy(*keys)).applyInArrow(
        process_cogroup, spark_schema
    )


def rows_to_columns(rows: Sequence[tuple], schema: str) -> Columns:
    """Transpose rows into columns. Values must be in schema order; structs are not supported."""
    names = [field.split()[0] for field in schema.split(",")]
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`to_list_array`, but pack rows as bytes to avoid Spark's per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary(column, dtype) -> np.ndarray:
    """Decode a :func:`pack_binary` column into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _table(columns: Columns, layout: pa.Schema) -> pa.Table:
    # Spark strings can hold arbitrary bytes, so skip UTF-8 validation.
    def cast_column(values, arrow_type):
        if not isinstance(values, (pa.Array, pa.ChunkedArray)):
            values = pa.array(
                values, pa.binary() if arrow_type == pa.string() else arrow_type
            )
        return pc.cast(
            values, options=pc.CastOptions(arrow_type, allow_invalid_utf8=True)
        )

    return pa.table(
        [cast_column(columns[field.name], field.type) for field in layout],
        schema=layout,
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            np.cumsum(row_bytes) // _BATCH_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def _prepare_arrow_udf(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so executors do not need it installed."""
    with _ship_package_lock:
        if spark.sparkContext in _package_shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}/{_PACKAGE_DIR.name}-tasks.zip"
        files.create(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _package_shipped_to.add(spark.sparkContext)

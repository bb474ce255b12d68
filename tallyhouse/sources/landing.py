"""Readers for the JSON files that source systems deliver to the landing zone."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    expr,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    ltrim,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from tallyhouse import schemas
from tallyhouse.functions.columns import all_of, optimization_barrier
from tallyhouse.functions.json_text import (
    decode_object,
    decoded_value,
    parse_exact_amount,
    with_raw_field_text,
)
from tallyhouse.sources import files

_DAY_PREFIX = "day="


class ManifestError(ValueError):
    """Raised when a manifest file is unreadable and cannot be used for reconciliation."""


@dataclass(frozen=True)
class LandingZone:
    """Paths to the four inputs of a load. Each JSON input may be a file or a directory."""

    root: str

    @property
    def transactions(self) -> str:
        return f"{self.root}/transactions"

    @property
    def customers(self) -> str:
        return f"{self.root}/customers.json"

    @property
    def changes(self) -> str:
        return f"{self.root}/customer_changes.json"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest.json"

    def require_complete(self, spark: SparkSession) -> None:
        """Raise ``FileNotFoundError`` listing all missing inputs, if any."""
        input_paths = (self.transactions, self.customers, self.changes, self.manifest)
        missing_paths = [path for path in input_paths if not files.exists(spark, path)]
        if missing_paths:
            raise FileNotFoundError(f"missing inputs: {', '.join(missing_paths)}")


def list_delivery_days(spark: SparkSession, folder: str) -> list[date]:
    """Return the sorted dates of the ``day=YYYY-MM-DD`` partitions in ``folder``."""
    names = [
        name for name in files.list_names(spark, folder) if name.startswith(_DAY_PREFIX)
    ]
    return [date.fromisoformat(name.removeprefix(_DAY_PREFIX)) for name in names]


def compute_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of all files in ``paths`` without reading them."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def read_transactions(
    spark: SparkSession, folder: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read all day partitions, or only ``days``, and parse with :func:`decode_transactions`."""
    paths = (
        [folder] if days is None else [f"{folder}/{_DAY_PREFIX}{day}" for day in days]
    )
    text_df = spark.read.option("basePath", folder).text(paths, lineSep="\n")
    return decode_transactions(_to_raw_lines(text_df))


def stream_transactions(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read a stream like :func:`read_transactions`, passing ``options`` to Spark's file source."""
    reader = spark.readStream.schema("value string, day date").options(**options)
    return decode_transactions(_to_raw_lines(reader.text(folder, lineSep="\n")))


def decode_transactions(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line`` with the declared schema, returning one row per non-blank line.

    The result has the transaction fields, ``source_day``, ``raw_line`` and ``is_corrupt``. A line
    is corrupt if it is not a JSON object (all fields are null) or if its amount is invalid (only
    the amount is null). Unknown keys are ignored and missing keys become null, so old and new
    files can be read with the same schema when an optional field is added.
    """
    line, record = col("raw_line"), col("_record")
    parsed_df = _with_parsed_record(lines_df, schemas.RAW_TRANSACTION)
    parsed_df = parsed_df.withColumn(
        "amount", parse_exact_amount(record["amount"], line)
    )
    field_names = schemas.RAW_TRANSACTION.names
    fields = [name if name == "amount" else f"_record.{name}" for name in field_names]
    is_corrupt = record.isNull() | (
        record["amount"].isNotNull() & col("amount").isNull()
    )
    return parsed_df.select(
        *fields, "source_day", "raw_line", is_corrupt.alias("is_corrupt")
    )


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read a customer extract, returning one row per non-blank line.

    If a line is not a JSON object, its fields are null and ``corrupt_line`` holds the raw text.
    """
    return _read_records(spark, path, schemas.CUSTOMER)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a change feed like :func:`read_customers`, also marking invalid IDs or dates corrupt.

    A feed of plain customer records has null change IDs and dates.
    """
    return _read_records(spark, path, schemas.CUSTOMER_CHANGE)


def read_manifest(
    spark: SparkSession, path: str, exact_sums: bool = False
) -> DataFrame:
    """Read manifest files, failing fast unless each is a single JSON array of entries.

    Source systems report sums as doubles. Set ``exact_sums`` to read the sums in manifests written
    by this library as decimals.
    """
    _require_json_arrays(spark, path)
    schema = schemas.MANIFEST_FILE
    if exact_sums:
        schema = schemas.build_schema(schema, expected_sum_amount=schemas.MONEY_TOTAL)
    manifest_df = spark.read.json(path, schema=schema, multiLine=True)
    return manifest_df.withColumnRenamed("date", "manifest_date")


def _require_json_arrays(spark: SparkSession, path: str) -> None:
    files_df = spark.read.text(path, wholetext=True)
    content = ltrim("value", lit("\ufeff"))
    # A sentinel key after the array confirms that the parser reached the end of the file.
    keys = json_object_keys(concat(lit('{"file":'), content, lit(',"end":0}')))
    entries = from_json(content, "array<struct<date: string>>")
    is_valid = (size(entries) == json_array_length(content)) & (
        keys == lit(["file", "end"])
    )
    path_if_invalid = when(
        ~is_valid.eqNullSafe(True), col("_metadata.file_path")
    ).alias("path")
    invalid_path, num_files_read = (
        files_df.select(path_if_invalid).agg(F.min("path"), count("*")).first()
    )
    # Spark skips empty files, so check for them separately.
    if not invalid_path and num_files_read < len(input_files := files_df.inputFiles()):
        invalid_path = next(
            uri for uri in input_files if files.is_empty(spark, unquote(uri))
        )
    if invalid_path:
        raise ManifestError(f"{unquote(invalid_path)} is not a JSON array of entries")


def _with_parsed_record(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines and add ``_record``, a struct of strings that is null if parsing fails."""
    line = col("raw_line")
    string_schema = schemas.build_schema(**dict.fromkeys(schema.names, StringType()))
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    return (
        lines_df.filter(line.startswith("{") | line.rlike(r"\S"))
        .withColumn("_envelope", decode_object(line, string_schema))
        .withColumn("_record", decoded_value(col("_envelope")))
        .withColumn(
            "_record", with_raw_field_text(col("_record"), string_schema, string_fields)
        )
    )


def _read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    lines_df = spark.read.text(path, lineSep="\n").selectExpr("value AS raw_line")
    is_castable = all_of(
        expr(
            f"_record.{name} IS NULL OR try_cast(_record.{name} AS {dtype}) IS NOT NULL"
        )
        for name, dtype in schemas.get_column_types(schema).items()
        if dtype != "string"
    )
    typed_record = optimization_barrier(
        when(is_castable, col("_record").cast(schema))
    ).alias("typed")
    records_df = _with_parsed_record(lines_df, schema).select("raw_line", typed_record)
    return records_df.selectExpr(
        "typed.*", "IF(typed IS NULL, raw_line, NULL) AS corrupt_line"
    )


def _to_raw_lines(text_df: DataFrame) -> DataFrame:
    day = col("day") if "day" in text_df.columns else lit(None)
    return text_df.select(
        col("value").alias("raw_line"), day.try_cast("date").alias("source_day")
    )

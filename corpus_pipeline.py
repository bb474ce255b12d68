"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the document
schema, so a stage can be skipped or its output inspected like any other corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.quality import apply_quality_rules, learn_quality_rules
from tallyhouse.llm.queries import packing_layout
from tallyhouse.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base check (e.g. null or empty text) or a learned quality rule."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return _restore_input_columns(
        apply_quality_rules(_nest_input_columns(docs), rules).filter("kept")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by at least five documents. Documents left empty are retained."""
    cleaned = _restore_input_columns(dedup_lines(_nest_input_columns(docs)))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Each stage's operator defines how it handles null or duplicate ids, duplicate rows and very long
    texts. Extra columns reach the last stage unchanged, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("given")
    )


def _restore_input_columns(docs: DataFrame) -> DataFrame:
    restored_row = col("given").withField("text", col("text"))
    return docs.select(restored_row.alias("given")).select("given.*")

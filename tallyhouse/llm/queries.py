"""Predefined ``(spark, data_dir)`` queries that each run one operator over a full corpus table.

Cleaned text and token ids are reported as digests, so results are cheap to compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, crc32, lit, sha2, size

from tallyhouse.llm.corpus import read_table, resolve_tokenizer_path
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.packing import pack_pieces, tokenize_pieces
from tallyhouse.llm.quality import apply_quality_rules, learn_quality_rules
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.token_matrices import (
    build_token_matrices,
    unpack_segments,
    write_matrices,
)
from tallyhouse.sources.scratch import new_scratch_path


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and outcome."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = apply_quality_rules(documents, rules)
    return evaluated.select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing non-content elements and site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "n_template_blocks")


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token id matrices and return every segment in the output files."""
    documents = read_table(spark, data_dir, "documents")
    matrices = build_token_matrices(
        documents, resolve_tokenizer_path("byte_bpe_50k.json")
    )
    segments = unpack_segments(
        write_matrices(matrices, new_scratch_path(spark, "matrices"))
    )
    return segments.withColumn("ids_crc32", crc32("ids")).drop("ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarize each cleaned document."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize each cleaned document."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=200
    )
    span_count = size("spans").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return JaccardJoin.of(documents, width=5, percent=80).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Run :func:`sequence_packing` on ``documents``, shuffling checksums instead of token ids."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    pieces = tokenize_pieces(documents, tokenizer_path, end_id=1, capacity=4096)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=4096
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least five documents and summarize each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = dedup_lines(documents, min_chars=40, min_documents=5)
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)

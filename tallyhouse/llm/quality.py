"""Document quality filtering with interpretable rules learned from labelled text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

from tallyhouse.llm import decision_list
from tallyhouse.llm.arrays import span_coverage_mask, group_indices, sum_by_group
from tallyhouse.llm.blocks import select_id_and_text
from tallyhouse.llm.decision_list import DecisionList
from tallyhouse.llm.tasks import Columns, add_columns
from tallyhouse.llm.texts import WHITE_SPACE, Texts, Words

# Byte values counted by each statistic. UTF-8 has one byte outside 0x80-0xBF per code point.
_COUNTED_BYTES = {
    "word_chars": bytes(
        sorted(set(range(256)) - set(range(0x80, 0xC0)) - set(WHITE_SPACE))
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
_REPEAT_NGRAM_SIZE = 3

STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full text. Null text yields all zeros.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the
    text.
    """
    return add_columns(
        documents, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_examples: int = 20_000,
) -> DecisionList:
    """Learn rejection rules from ``labels`` (``doc_id`` and ``quality``, where 0 means bad).

    The rules are fitted on at most ``max_examples`` labelled documents, sampled by id hash and
    excluding those that fail the base checks. Labels with a null id or quality are ignored, and a
    document with conflicting labels counts as good. Unless both classes are present, the decision
    list is empty and rejects nothing.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = matched_labels.groupBy("doc_id").agg(
        (F.max("quality") == 0).alias("is_bad")
    )
    sort_keys = xxhash64("doc_id"), "doc_id"
    sampled_labels = broadcast(doc_labels.orderBy(*sort_keys).limit(max_examples))
    sample_stats = with_statistics(
        select_id_and_text(documents).join(sampled_labels, "doc_id")
    )
    features = _feature_columns()
    examples = (
        sample_stats.filter(~_fails_base_checks(min_words))
        .select(
            "doc_id",
            "is_bad",
            *(column.alias(name) for name, column in features.items()),
        )
        .orderBy(*sort_keys, *features)
        .limit(max_examples)
        .toArrow()
    )
    feature_values = {name: examples[name].to_numpy() for name in features}
    return decision_list.fit_decision_list(
        feature_values, examples["is_bad"].to_numpy()
    )


def apply_quality_rules(
    documents: DataFrame, rules: DecisionList, min_words: int = 50
) -> DataFrame:
    """Add the statistics, ``base_failed``, ``rejected_by`` (first matching rule) and ``kept``.

    A document fails the base checks if it has fewer than ``min_words`` words (including null or
    empty text) or if over half its words are in repeated trigrams. It is kept if it passes the base
    checks and matches no rule.

    Each row is evaluated independently on its full text, without a shuffle, so ids may be null or
    duplicated. Other columns pass through unless an added column has the same name. Empty input
    produces empty output.
    """
    check_columns = {
        "base_failed": _fails_base_checks(min_words),
        "rejected_by": rules.first_match(_feature_columns()),
    }
    evaluated = with_statistics(documents).withColumns(check_columns)
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def _fails_base_checks(min_words: int) -> Column:
    return (col("n_words") < min_words) | (2 * col("n_repeat_words") > col("n_words"))


def _feature_columns() -> dict[str, Column]:
    """Return the rule features, expressed as ratios so that rules apply to text of any length."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "exclamations_per_word": ("n_exclamations", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "mean_word_length": ("word_chars", "n_words"),
        "digit_share": ("n_digits", "word_chars"),
        "stops_per_word": ("n_stops", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in ratios.items()
    }


def _compute_statistics(piece: pa.RecordBatch) -> Columns:
    texts = Texts.of(piece["text"])
    words = Words(texts)
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in texts.items
        ]
    )
    lines_per_doc = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in texts.items
    ]
    return {
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        "n_words": words.counts,
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_starts, hashes, counts = words.windows(_REPEAT_NGRAM_SIZE)
    keys = hashes + group_indices(counts).astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = ngram_starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return sum_by_group(
        span_coverage_mask(starts, starts + _REPEAT_NGRAM_SIZE, len(words)),
        words.bounds,
    )

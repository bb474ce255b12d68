"""Small synthetic test corpora, including deliberate edge cases."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket kept n_words N_Removed spans start length offset count key size item_id line "
    "component_id quality keeper sequence_id _salt text_hash"
).split()


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text that shares no long passage with text from another seed."""
    rng = random.Random(seed)
    words = (
        f"{rng.choice('aébñk')}w{rng.randrange(vocab_size):x}" for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def generate_edge_case_rows() -> Rows:
    """Generate document rows that cover edge cases.

    Includes exact and near-duplicate texts, shared passages, repetition within a document,
    nulls, duplicate rows and very long texts.
    """
    passage, original = prose(1, 60), prose(2, 150)
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "One\xa0two \x1c \x00 three\u2003four 😀",
        original,
        original,
        original.replace(" ", " \n\t").upper(),
        original.replace(" ", "  "),
        *(replace_random_words(original, seed, seed % 7) for seed in range(20)),
        *(f"{prose(100 + n, n)} {passage} {prose(200 + n, 40 - n)}" for n in range(40)),
        "la " * 300,
        f"{prose(3, 50)} {prose(4, 9)} {prose(3, 50)}",
        "x" * 70_000,
        f"{prose(5, 30_000)} {passage}",
    ]
    duplicate_id_rows = [(900, prose(6, 80)), (900, prose(6, 80)), (900, prose(7, 80))]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, prose(8, 80)),
        (None, passage),
        (None, None),
    ]


def generate_overlapping_repeat_rows(seed: int, num_rows: int = 60) -> Rows:
    """Generate texts from a three-word vocabulary so that repeated spans overlap heavily."""
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices(["a", "b", "é"], k=rng.randrange(40))))
        for n in range(num_rows)
    ]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal ones."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(tuple(row) for row in rows)

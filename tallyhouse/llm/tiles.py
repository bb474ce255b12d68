"""Select the tiles of the Jaccard join's matrix product and the candidate rows to shuffle for each.

A tile pairs a ``light`` panel with a ``heavy`` one. ``light_rows`` and ``heavy_rows`` hold the
candidate row indices (null means all rows), and ``share`` is the cost relative to a full tile.

All rows list their columns in the same global order, rarest first. The first column shared by two
matching rows lies in both prefixes, and their overlap is limited to the columns from there on. This
positional filter gives an upper bound on the size of a matching set, called the row's reach at that
column (Xiao, Wang, Lin and Yu, WWW 2008).
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    every,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.arrays import group_indices, concat_ranges, run_offsets
from tallyhouse.llm.tasks import Columns, rows_to_columns, map_batches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# If a column occurs in more than this many rows of a panel, use all rows instead of listing them.
_MAX_LISTED_ROWS = 32
# A heavy panel is shuffled and indexed once for many tiles; each tile costs this fraction of that.
_VISIT_SHARE = 1 / 16
_POSTING_SCHEMA = (
    "column long, label binary, weight long, panel binary, least long, reach long, "
    "widest double, rows array<int>"
)


class Prefixes(NamedTuple):
    """Prefix entries as parallel arrays: ``column``, ``row`` and the row's ``reach`` there."""

    column: np.ndarray
    row: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(
        cls, percent: int, sizes: Sequence[int], rows: Sequence[bytes]
    ) -> "Prefixes":
        """Build from the set sizes and each set's packed shared columns, ordered rarest first."""
        sizes = np.array(sizes)
        shared_counts = np.array([len(row) // 8 for row in rows])
        min_overlap = -(-percent * sizes // 100)
        lengths = shared_counts - min_overlap + 1
        columns = b"".join(row[: 8 * length] for row, length in zip(rows, lengths))
        row = group_indices(lengths)
        max_overlap = shared_counts[row] - concat_ranges(
            np.zeros_like(lengths), lengths
        )
        reach = max_overlap * (100 + percent) // percent - sizes[row]
        return cls(np.frombuffer(columns, np.int64), row, reach)


def build_full_tiles(pairs: DataFrame) -> DataFrame:
    """Build a tile covering all rows for each pair of ``light`` and ``heavy`` panels."""
    all_rows = lit(None).cast("array<int>")
    return pairs.withColumns(
        {"light_rows": all_rows, "heavy_rows": all_rows, "share": lit(1.0)}
    )


def build_star_tiles(panels: DataFrame) -> DataFrame:
    """Pair each panel with the two others that are most often heaviest in its prefix columns."""
    prefixes = _explode_prefix_columns(panels)
    agg_exprs = F.max("one").alias("other"), count("*").alias("panels")
    centres = prefixes.groupBy("column").agg(*agg_exprs).filter("panels > 1")
    candidates = lookup_join(prefixes, centres, ["column"], "inner").filter(
        "one <> other"
    )
    rank = row_number().over(Window.partitionBy("one").orderBy(desc("count"), "other"))
    ranked = candidates.groupBy("one", "other").count().withColumn("place", rank)
    top_candidates = ranked.filter("place <= 2").filter(_passes_size_filter())
    pairs = top_candidates.selectExpr("one.panel AS light", "other.panel AS heavy")
    return materialize(build_full_tiles(pairs), "tiles")


def build_candidate_tiles(
    panels: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Build tiles covering every match between rows in different panels with different labels.

    ``labels`` has columns ``panel``, ``member`` and ``label``. Two panels whose rows all share one
    label are never paired.
    """
    postings = _build_prefix_postings(panels, labels, percent)
    left_labels = postings.select("column", "label").distinct()
    right_labels = left_labels.toDF("column", "other_label")
    label_pairs = lookup_join(
        left_labels,
        right_labels,
        ["column"],
        "inner",
        col("label") < col("other_label"),
    )
    left_postings = lookup_join(
        postings, label_pairs, ["column", "label"], "inner"
    ).drop("label")
    right_postings = postings.toDF("column", "other_label", "other")
    candidates = lookup_join(
        right_postings, left_postings, ["column", "other_label"], "inner"
    )
    return _group_into_tiles(
        candidates.filter("one.panel <> other.panel").filter(_passes_size_filter())
    )


def without(tiles: DataFrame, processed: DataFrame) -> DataFrame:
    """Exclude tiles whose panel pair, in either order, appears in ``processed``."""
    pair_key = sort_array(array("light", "heavy")).alias("pair")
    return (
        tiles.select("*", pair_key)
        .join(processed.select(pair_key), "pair", "left_anti")
        .drop("pair")
    )


def _passes_size_filter() -> Column:
    return expr("one.reach >= other.least AND other.reach >= one.least")


def _explode_prefix_columns(panels: DataFrame) -> DataFrame:
    panel_stats = struct("weight", "panel", "least", "reach").alias("one")
    return panels.select("panel", panel_stats, explode("prefix").alias("column"))


def _build_prefix_postings(
    panels: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Build an inverted index of the prefix columns that span multiple labels.

    Each posting's ``one`` struct holds the rows of a single panel that may match on ``column``.
    """
    ordered_labels = sort_array(collect_list(struct("member", "label")))["label"]
    panel_labels = labels.groupBy("panel").agg(ordered_labels.alias("labels"))
    label_ranges = panel_labels.selectExpr(
        "panel", "array_min(labels) AS low", "array_max(labels) AS high"
    )
    prefixes = _explode_prefix_columns(panels)
    is_unresolved = (count("*") > 1) & (F.min("low") < F.max("high"))
    columns = (
        prefixes.join(label_ranges, "panel")
        .groupBy("column")
        .agg(F.min("one.least").alias("least"), is_unresolved.alias("is_open"))
    )
    columns = materialize(columns.filter("is_open").drop("is_open"), "open-columns")
    unresolved_panels = (
        lookup_join(prefixes.drop("one"), columns, ["column"], "inner")
        .groupBy("panel")
        .agg(sort_array(collect_list(struct("column", "least"))).alias("open"))
        .join(panel_labels, "panel")
        .select("panel", "labels", "open.column", "open.least")
    )
    panel_data = panels.select("panel", "weight", "sizes", "rows")
    panels_to_index = panel_data.join(
        materialize(unresolved_panels, "open-panels"), "panel"
    )
    postings = materialize(
        map_batches(
            panels_to_index, partial(_batch_postings, percent), _POSTING_SCHEMA
        ),
        "holders",
    )
    return postings.select(
        "column", "label", struct(*postings.columns[2:]).alias("one")
    )


def _batch_postings(percent: int, panels: pa.RecordBatch) -> Columns:
    postings_by_panel = (
        _panel_postings(percent, panel.as_py()) for panel in panels.to_struct_array()
    )
    return rows_to_columns(
        [posting for postings in postings_by_panel for posting in postings],
        _POSTING_SCHEMA,
    )


def _panel_postings(percent: int, panel: dict) -> Iterator[tuple]:
    """Yield a panel's postings, one per column and label group.

    Rows with the panel's most common label keep it; the rest share a panel-specific synthetic label.
    """
    entries = Prefixes.of(percent, panel["sizes"], panel["rows"])
    sizes = np.array(panel["sizes"])
    columns = np.array(panel["column"])
    min_sizes = np.array(panel["least"])
    column_idx = np.searchsorted(columns, entries.column).clip(max=len(columns) - 1)
    is_candidate = (columns[column_idx] == entries.column) & (
        entries.reach >= min_sizes[column_idx]
    )

    ((top_label, _),) = Counter(panel["labels"]).most_common(1)
    has_top_label = np.array([label == top_label for label in panel["labels"]])[
        entries.row
    ]
    panel_id, weight = panel["panel"], panel["weight"]
    max_row_share = max(map(len, panel["rows"])) / weight
    for label, label_mask in (
        (top_label, has_top_label),
        (panel_id + panel_id, ~has_top_label),
    ):
        entry_idx = np.flatnonzero(is_candidate & label_mask)
        entry_idx = entry_idx[np.argsort(entries.column[entry_idx], kind="stable")]
        for start, end in pairwise(run_offsets(entries.column[entry_idx])):
            column, rows, reach = (values[entry_idx[start:end]] for values in entries)
            listed_rows = rows if len(rows) <= _MAX_LISTED_ROWS else None
            yield column[0], label, weight, panel_id, sizes[
                rows
            ].min(), reach.max(), max_row_share, listed_rows


def _group_into_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per panel pair from the union of its candidate rows across all columns.

    The side with fewer entries in those rows is the light side, which is shuffled to the heavy one.
    """
    sides = {"first": least("one", "other"), "second": greatest("one", "other")}

    def aggregate_side(side: str) -> Column:
        listed_rows = sort_array(array_distinct(flatten(collect_set(f"{side}.rows"))))
        rows = when(every(isnotnull(f"{side}.rows")), listed_rows)
        share = least(array_size(rows) * F.max(f"{side}.widest"), lit(1.0))
        weight = share * F.max(f"{side}.weight")
        panel = F.max(f"{side}.panel")
        fields = {"weight": weight, "panel": panel, "share": share, "rows": rows}
        return struct(*(value.alias(name) for name, value in fields.items())).alias(
            side
        )

    pairs = candidates.withColumns(sides).groupBy("first.panel", "second.panel")
    ordered_pairs = pairs.agg(*map(aggregate_side, sides)).select(
        least(*sides).alias("light"), greatest(*sides).alias("heavy")
    )
    share = greatest("light.share", col("heavy.share") * _VISIT_SHARE)
    tiles = ordered_pairs.select(
        "light.panel", "heavy.panel", "light.rows", "heavy.rows", share
    )
    return tiles.toDF("light", "heavy", "light_rows", "heavy_rows", "share")

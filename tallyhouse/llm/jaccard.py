"""An exact Jaccard self-join as a blocked sparse product of the document-by-shingle matrix.

Multiplying the binary matrix by its transpose gives all pairwise overlaps. Rows are grouped into
panels of bounded size, and a task multiplies one pair of panels (a tile) at a time. Set size bounds
prune most of the product without losing any link (a pair that meets the similarity threshold):

* Columns with a single entry are dropped, as are rows with too few remaining entries to match.
* Matching rows must share a column in their prefixes, the rarest few columns of each. Only tiles
  whose panels share a prefix column are computed, and only for rows with enough columns remaining
  from that position on.
* Within a tile, overlaps below the minimum required by the two set sizes are discarded.

Identical sets are deduplicated into one row. Rows are assigned to panels by a blocking key
(``home``), a column of typical frequency for the row. Near-duplicates usually share this key, so
most links fall in diagonal tiles.
"""

import zlib
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    ifnull,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import counts_to_offsets, is_first
from tallyhouse.llm.blocks import BLOCK_BYTES, Blocks
from tallyhouse.llm.census import REQUEST_SCHEMA, GlobalKeyAggregator
from tallyhouse.llm.corpus import wrap_with_row_key, row_key
from tallyhouse.llm.panels import Panel, label_components
from tallyhouse.llm.tasks import Columns, rows_to_columns, map_groups, map_batches
from tallyhouse.llm.texts import Texts, Words, to_utf8_bytes
from tallyhouse.llm.tiles import (
    Prefixes,
    build_candidate_tiles,
    build_star_tiles,
    build_full_tiles,
    without,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_PANEL_ROWS = 512
_TILES_PER_COPY = 12
_CLASSES_PER_DOUBLING = 8
_INCIDENCE_SCHEMA = (
    "doc_id long, checksum long, size long, member binary, home long, columns binary"
)
_PANEL_SCHEMA = (
    "panel binary, members array<binary>, leaders array<binary>, sizes array<long>, "
    "rows array<binary>, prefix array<long>, weight long, least long, reach long"
)
_PER_ROW_FIELDS = ("members", "leaders", "sizes", "rows")
_LINK_COUNT_SCHEMA = "member binary, n_links long"
_EDGE_SCHEMA = "a binary, b binary"
_LINK_SCHEMA = "a binary, b binary, overlap long, similarity double"


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each set holds the distinct shingles of ``width`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text forms a single shingle. Shingles are compared by 64-bit hashes.

    A text that is null or has no words has an empty set and matches nothing. Texts are never
    truncated. Each row is a separate document, so ids may be duplicated or null; a component's id
    is null only if all its ids are. Other columns are ignored, and empty input returns no rows.
    """

    percent: int
    membership: DataFrame
    panels: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        width: int = 5,
        percent: int = 80,
        panel_entries: int = 1 << 17,
        block_bytes: int = BLOCK_BYTES,
    ) -> "JaccardJoin":
        """Build the panels. ``panel_entries`` and ``block_bytes`` only affect partitioning."""
        if not 0 < percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")
        blocks = Blocks.of(documents, block_bytes)
        aggregator = GlobalKeyAggregator(blocks.count, judge=_frequency_class)
        frequencies = aggregator.settle(
            blocks.map(
                partial(_request_shingle_counts, aggregator, width), REQUEST_SCHEMA
            )
        )
        rows = blocks.join(
            frequencies,
            partial(_build_incidence_rows, aggregator, width, percent),
            _INCIDENCE_SCHEMA,
        )
        incidence = materialize(rows, "incidence")
        partitioned = _assign_partitions(
            incidence.filter(col("home").isNotNull()), panel_entries, blocks.count
        )
        panels = map_groups(
            partitioned, ["part"], partial(_build_panels, percent), _PANEL_SCHEMA
        )
        membership = incidence.select(
            "doc_id",
            row_key(col("checksum")),
            col("size").alias("n_shingles"),
            "member",
        )
        return cls(percent, membership, materialize(panels, "panels"))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component. Tiles that cannot
        merge components are skipped, so the cost of a large near-duplicate cluster is linear in its
        size. An outside row is compared with the entire cluster only if it contains enough of the
        cluster's shared text to match.
        """
        component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
        return self._grouped().select("doc_id", "n_shingles", component_id)

    def pairs(self) -> DataFrame:
        """Return each link between distinct sets once: ``a``, ``b``, ``overlap``, ``similarity``.

        ``membership`` maps each document to its set id, ``member``. The number of links in a
        near-duplicate cluster is quadratic in its size.
        """
        return self._multiply(self._every_tile(), _list_links, _LINK_SCHEMA)

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of rows directly linked to it.

        Includes exact duplicates. Multiplies the tiles of :meth:`pairs`, but aggregates per tile.
        """
        set_counts = self.membership.filter("n_shingles > 0").groupBy("member").count()
        set_counts = materialize(set_counts, "sets")
        positions = self.panels.selectExpr(
            "panel", "posexplode(members) AS (place, member)"
        )
        ordered_counts = sort_array(collect_list(struct("place", "count")))["count"]
        copy_counts = (
            positions.join(set_counts, "member")
            .groupBy("panel")
            .agg(ordered_counts.alias("copies"))
        )
        weighted_join = replace(
            self, panels=self.panels.join(materialize(copy_counts, "copies"), "panel")
        )
        cross_set_counts = weighted_join._multiply(
            self._every_tile(), _count_links, _LINK_COUNT_SCHEMA, "copies"
        )
        partial_counts = cross_set_counts.union(
            set_counts.selectExpr("member", "count - 1")
        ).filter("n_links > 0")
        totals = materialize(
            partial_counts.groupBy("member").agg(F.sum("n_links").alias("total")),
            "totals",
        )
        with_totals = lookup_join(
            self.membership, totals, ["member"], spread_by="row_key"
        )
        return with_totals.select("doc_id", zeroifnull("total").alias("n_links"))

    def keep_first(self, documents: DataFrame) -> DataFrame:
        """Deduplicate the join's input, keeping one row with the smallest id per component."""
        is_representative = bool_or(col("row_key") == col("first.row_key")).alias(
            "leads"
        )
        by_row_key = self._grouped().dropna(subset="label").groupBy("row_key")
        duplicate_keys = by_row_key.agg(
            is_representative, count("*").alias("rows")
        ).filter("NOT leads OR rows > 1")
        duplicate_keys = materialize(duplicate_keys, "near-copies")
        keyed_documents = wrap_with_row_key(documents)
        deduplicated = keyed_documents.join(
            duplicate_keys.select("row_key"), "row_key", "left_anti"
        )
        if not (tied_keys := duplicate_keys.filter("leads")).isEmpty():
            tied_rows = keyed_documents.join(tied_keys, "row_key", "left_semi")
            ranked = tied_rows.withColumn("rank", xxhash64(col("row").cast("string")))
            deduplicated = deduplicated.union(
                deduplicate_by_key(ranked, ["row_key"], ["rank"]).drop("rank")
            )
        return deduplicated.select("row.*")

    def _grouped(self) -> DataFrame:
        """Return ``membership`` with the component's ``first`` row for rows that may have links."""
        initial_labels = self.panels.select(
            "panel", inline(arrays_zip("members", "leaders"))
        )
        star_tiles = build_star_tiles(self.panels)
        labels = self._relabel(
            initial_labels.toDF("panel", "member", "label"), star_tiles
        )
        remaining_tiles = without(
            build_candidate_tiles(self.panels, labels, self.percent), star_tiles
        )
        labels = self._relabel(labels, materialize(remaining_tiles, "tiles")).drop(
            "panel"
        )

        labelled = lookup_join(self.membership, labels, ["member"], spread_by="row_key")
        labelled = materialize(labelled, "labelled")
        sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
        representatives = (
            labelled.dropna(subset="label")
            .groupBy("label")
            .agg(F.min(sort_key).alias("first"))
        )
        return lookup_join(labelled, representatives, ["label"], spread_by="row_key")

    def _relabel(self, labels: DataFrame, tiles: DataFrame) -> DataFrame:
        """Merge the component labels of sets that are linked in the given tiles."""
        if tiles.isEmpty():
            return labels
        edges = materialize(
            self._multiply(tiles, _build_spanning_forest, _EDGE_SCHEMA), "links"
        )
        if edges.isEmpty():
            return labels
        for endpoint, other_endpoint in ("ab", "ba"):
            endpoint_labels = labels.select(col("member").alias(endpoint), "label")
            edges = lookup_join(
                edges, endpoint_labels, [endpoint], spread_by=other_endpoint
            )
            edges = edges.select(col("label").alias(endpoint), other_endpoint)
        label_mapping = connected_components(edges).select(
            col("node").alias("label"), "component"
        )
        with_components = lookup_join(
            labels, label_mapping, ["label"], spread_by="member"
        )
        label = coalesce("component", "label").alias("label")
        return materialize(with_components.select("panel", "member", label), "labels")

    def _every_tile(self) -> DataFrame:
        labels = self.panels.selectExpr(
            "panel", "explode(members) AS member", "panel AS label"
        )
        diagonal = build_full_tiles(
            self.panels.selectExpr("panel AS light", "panel AS heavy")
        )
        off_diagonal = build_candidate_tiles(self.panels, labels, self.percent)
        return materialize(off_diagonal.unionByName(diagonal), "tiles")

    def _multiply(
        self, tiles: DataFrame, report, schema: str, *extra_fields: str
    ) -> DataFrame:
        """Compute the tiles, salting each panel to one replica per few full tiles to limit skew."""
        row_fields = (*_PER_ROW_FIELDS, *extra_fields)
        num_salts = ceil(F.sum("share") / _TILES_PER_COPY).alias("salts")
        for side, other_side in (("light", "heavy"), ("heavy", "light")):
            salt_counts = tiles.groupBy(side).agg(num_salts)
            salt = pmod(xxhash64(other_side), "salts").alias(f"{side}_salt")
            tiles = lookup_join(
                tiles, salt_counts, [side], spread_by=other_side
            ).select(*tiles.columns, salt)
        tiles = materialize(tiles, "tiles")

        def join_panel(df: DataFrame, side: str) -> DataFrame:
            join_keys = [side, f"{side}_salt"]
            content = struct(*row_fields).alias("content")
            panels = self.panels.select(col("panel").alias(side), content)
            return df.join(
                panels.join(tiles.select(*join_keys).distinct(), side).hint("merge"),
                join_keys,
            )

        def select_candidate_rows(field: str) -> Column:
            values = col("content")[field]
            return ifnull(transform("light_rows", lambda i: values[i]), values).alias(
                field
            )

        light = struct(*map(select_candidate_rows, row_fields), "heavy_rows").alias(
            "light"
        )
        # Near-duplicates compress so well that Spark would otherwise coalesce these partitions.
        strips = (
            join_panel(tiles, "light")
            .select("heavy", "heavy_salt", light)
            .repartition(get_shuffle_partitions(tiles), "heavy", "heavy_salt")
            .groupBy("heavy", "heavy_salt")
            .agg(collect_list("light").alias("lights"))
        )
        multiply = partial(_multiply_strips, self.percent, report, schema)
        return map_batches(join_panel(strips, "heavy"), multiply, schema)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per connected component of the :class:`JaccardJoin`, preserving all columns."""
    return JaccardJoin.of(documents, width, percent).keep_first(documents)


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    """Map document frequencies to a log scale, where 0 means a shingle is in only one document."""
    return np.minimum(_CLASSES_PER_DOUBLING * np.log2(counts), 255)


def _build_shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    _, hashes, counts = Words(texts).shingles(width)
    sorted_shingles = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [shingles[is_first(shingles)] for shingles in sorted_shingles]


def _request_shingle_counts(
    census: GlobalKeyAggregator, width: int, block: pa.Table
) -> Columns:
    return census.ask(
        np.concatenate(_build_shingle_sets(Texts.of(block["text"], lower=True), width))
    )


def _build_incidence_rows(
    census: GlobalKeyAggregator,
    width: int,
    percent: int,
    block: pa.Table,
    replies: pa.Table,
) -> Columns:
    """Build one row per document, storing columns once per block for each set that can match."""
    shingle_sets = _build_shingle_sets(Texts.of(block["text"], lower=True), width)
    frequency_classes = census.answers(np.concatenate(shingle_sets), replies)
    frequencies = np.split(
        frequency_classes, counts_to_offsets(list(map(len, shingle_sets)))[1:-1]
    )
    documents = zip(block["doc_id"].to_pylist(), to_utf8_bytes(block["text"]))
    rows, seen = [], set()
    for (doc_id, text), shingles, frequency in zip(
        documents, shingle_sets, frequencies
    ):
        set_id = xxh3_128_digest(shingles)
        blocking_key = None
        columns = None
        num_shared = np.count_nonzero(frequency)
        if (
            num_shared
            and 100 * num_shared >= percent * len(shingles)
            and set_id not in seen
        ):
            seen.add(set_id)
            rarest_first = shingles[np.argsort(frequency, kind="stable")[-num_shared:]]
            blocking_key = _select_blocking_key(shingles, frequency)
            columns = rarest_first.tobytes()
        rows.append(
            (doc_id, zlib.crc32(text), len(shingles), set_id, blocking_key, columns)
        )
    return rows_to_columns(rows, _INCIDENCE_SCHEMA)


def _select_blocking_key(shingles: np.ndarray, frequency: np.ndarray) -> int:
    """Select the smallest shingle within 2x of median frequency, avoiding edits and boilerplate."""
    median = int(np.sort(frequency)[len(frequency) // 2])
    return int(
        shingles[np.abs(frequency.astype(int) - median) <= _CLASSES_PER_DOUBLING][0]
        >> 1
    )


def _assign_partitions(
    incidence: DataFrame, panel_entries: int, num_partitions: int
) -> DataFrame:
    """Salt each blocking key into roughly panel-sized slices and hash each to a ``part``."""
    panel_fraction = greatest(col("size") / panel_entries, lit(1 / _PANEL_ROWS))
    slice_counts = incidence.groupBy("home").agg(
        ceil(F.sum(panel_fraction)).alias("slices")
    )
    hot_keys = materialize(slice_counts.filter("slices > 1"), "homes")
    salted = lookup_join(incidence, hot_keys, ["home"], spread_by="member")
    salted = salted.withColumn(
        "slice", pmod(xxhash64("member"), coalesce("slices", lit(1)))
    )
    partition_id = pmod(xxhash64("home", "slice"), lit(num_partitions)).alias("part")
    return salted.select(partition_id, "home", "slice", "member", "size", "columns")


def _build_panels(percent: int, part: pa.Table) -> Columns:
    """Self-join each slice, building one panel for its largest component and one for the rest."""
    slices = defaultdict(dict)
    for row in part.to_pylist():
        slices[row["home"], row["slice"]][row["member"]] = row["size"], row["columns"]
    panels = []
    for sets_by_id in slices.values():
        set_ids = sorted(sets_by_id)
        labels = np.zeros(1, int)
        if len(set_ids) > 1:
            slice_panel = Panel.of(*zip(*map(sets_by_id.get, set_ids)))
            labels = label_components(
                *np.nonzero(slice_panel.links(slice_panel, percent)), len(set_ids)
            )
        largest_component = np.bincount(labels).argmax()
        for mask in (labels == largest_component, labels != largest_component):
            rows = [
                (set_ids[i], set_ids[labels[i]], *sets_by_id[set_ids[i]])
                for i in np.flatnonzero(mask)
            ]
            if rows:
                panels.append(_build_panel_record(percent, *zip(*rows)))
    return rows_to_columns(panels, _PANEL_SCHEMA)


def _build_panel_record(
    percent: int, set_ids: tuple, labels: tuple, sizes: tuple, rows: tuple
) -> tuple:
    """Build a panel record with its prefix columns, minimum set size and maximum matchable size."""
    entries = Prefixes.of(percent, sizes, rows)
    prefix = np.sort(entries.column)
    metadata = (
        prefix[is_first(prefix)],
        sum(map(len, rows)),
        min(sizes),
        entries.reach.max(),
    )
    return set_ids[0], set_ids, labels, sizes, rows, *metadata


def _multiply_strips(
    percent: int, report, schema: str, strips: pa.RecordBatch
) -> Columns:
    results = []
    for light_panels, content in zip(strips["lights"], strips["content"]):
        full_content = content.as_py()
        load_full_panel = cache(partial(_load_panel, full_content))
        for light in light_panels.as_py():
            if (row_indices := light["heavy_rows"]) is None:
                heavy = full_content
                heavy_panel = load_full_panel()
            else:
                heavy = {
                    field: [values[i] for i in row_indices]
                    for field, values in full_content.items()
                }
                heavy_panel = _load_panel(heavy)
            results += report(
                light, heavy, _load_panel(light).links(heavy_panel, percent)
            )
    return rows_to_columns(results, schema)


def _load_panel(content: dict) -> Panel:
    return Panel.of(content["sizes"], content["rows"])


def _build_spanning_forest(light: dict, heavy: dict, links: np.ndarray) -> list[tuple]:
    """Return the edges of a spanning forest that preserves the tile's connectivity."""
    labels = light["leaders"] + heavy["leaders"]
    light_indices, heavy_indices = np.nonzero(links)
    roots = label_components(light_indices, heavy_indices + len(links), len(labels))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return sorted({(labels[i], labels[roots[i]]) for i in non_roots})


def _count_links(light: dict, heavy: dict, links: np.ndarray) -> list[tuple]:
    """Count the documents linked to each set within the tile."""
    is_link = links > 0
    if light["members"] == heavy["members"]:
        is_link = np.triu(is_link, 1)
    counts = np.append(is_link @ heavy["copies"], light["copies"] @ is_link)
    set_ids = light["members"] + heavy["members"]
    return [(set_ids[i], counts[i]) for i in np.flatnonzero(counts)]


def _list_links(light: dict, heavy: dict, links: np.ndarray) -> list[tuple]:
    if light["members"] == heavy["members"]:
        links = np.triu(links, 1)
    union_sizes = np.add.outer(light["sizes"], heavy["sizes"]) - links
    return [
        (
            light["members"][a],
            heavy["members"][b],
            links[a, b],
            links[a, b] / union_sizes[a, b],
        )
        for a, b in zip(*np.nonzero(links))
    ]

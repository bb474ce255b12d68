"""Extract the main text of web pages using a suffix array over each host's pages.

Site template text appears as long word sequences shared by many pages, regardless of its markup.
The word streams of a host's pages are concatenated and their suffixes sorted. Each range of
suffixes with a common prefix gives the number of pages that contain that shingle.

Large hosts are split across shards, while small hosts share one. Counts still cover the whole
host: a shingle in a given fraction of its pages reaches that fraction in at least one shard. Each
shard's suffix array therefore generates candidates, all shards of the host count them, and those
that meet the threshold are removed (Savasere, Omiecinski and Navathe, VLDB 1995).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    span_coverage_mask,
    is_first,
    mix,
    group_indices,
    run_offsets,
    sum_by_group,
)
from tallyhouse.llm.blocks import BLOCK_BYTES, estimate_num_partitions
from tallyhouse.llm.html_blocks import extract_text_blocks
from tallyhouse.llm.tasks import Columns, map_groups, map_batches
from tallyhouse.llm.texts import Texts, Words, to_utf8_bytes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
# Split hosts so that each shard holds slices of at least this many, which reduces skew.
_HOSTS_PER_SHARD = 4
_PARSED_SCHEMA = (
    "page_id long, url string, host long, shard int, is_whole_host boolean, "
    "text string, is_article boolean"
)
_STRING_COUNT_SCHEMA = "host long, string long, pages long"
_EXTRACTED_SCHEMA = "page_id long, url string, text string, n_template_blocks long"


def extract_main_text(
    pages: DataFrame,
    min_words: int = 8,
    share: float = 0.3,
    article_share: float = 0.75,
    article_pages: int = 4,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Extract the main text from rows of ``page_id``, ``url`` and ``html``, one block per line.

    Scripts and elements marked up as menus, ads, comments and similar are dropped during parsing.
    A shingle of ``min_words`` words, or an entire shorter block, is boilerplate if it appears on at
    least two pages and ``share`` of the host's pages. Articles may quote each other, so marked
    articles use the ``article_pages`` and ``article_share`` thresholds instead. A block is removed
    if boilerplate covers more than half of its words; other blocks are kept intact. To avoid
    treating duplicate pages as boilerplate, a shingle must appear on more pages than the page's
    rarest shingle.

    Returns one row per input row: ``page_id``, ``url``, ``text``, ``n_template_blocks`` (blocks
    removed as boilerplate) and ``n_chars``. Null or empty HTML produces empty text, and pages are
    never truncated. A page whose URL is null or has no host is filtered by its markup only. Ids may
    be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    ).withColumn("host", when(host != "", xxhash64(host)))
    sharded_pages, host_shards, num_partitions = _assign_shards(pages, shard_bytes)
    parsed = map_batches(sharded_pages, _parse_pages, _PARSED_SCHEMA).repartitionById(
        num_partitions, "shard"
    )
    remover = _BoilerplateRemover(min_words, share, article_share, article_pages)

    def replicate_to_shards(shingles: DataFrame) -> DataFrame:
        return lookup_join(shingles, host_shards, ["host"], "inner").repartitionById(
            num_partitions, "shard"
        )

    candidates = map_groups(
        parsed, ["shard"], remover.nominate, "host long, string long"
    ).distinct()
    counts = map_groups(
        parsed,
        ["shard"],
        remover.count,
        _STRING_COUNT_SCHEMA,
        replicate_to_shards(candidates),
    )
    totals = (
        counts.groupBy("host", "string")
        .agg(F.sum("pages").alias("pages"))
        .filter("pages > 1")
    )
    extracted = map_groups(
        parsed,
        ["shard"],
        remover.extract,
        _EXTRACTED_SCHEMA,
        replicate_to_shards(totals),
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _assign_shards(
    pages: DataFrame, shard_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the sharded pages, each host's shards and page count, and the partition count."""
    page_bytes = coalesce(octet_length("html"), lit(0)).cast("long") + 256
    aggregations = F.count("*").alias("host_pages"), F.sum(page_bytes).alias("bytes")
    hosts = materialize(pages.groupBy("host").agg(*aggregations), "hosts")
    total_bytes = hosts.agg(F.sum("bytes")).first()[0] or 1
    num_shards = estimate_num_partitions(pages, total_bytes, shard_bytes // 2)
    num_splits = ceil(col("bytes") / total_bytes * num_shards * _HOSTS_PER_SHARD)
    hosts = hosts.withColumn("shards", least(num_splits, lit(num_shards)))

    def compute_shard_id(salt: Column) -> Column:
        return pmod(F.hash("host") + salt, lit(num_shards)).cast("int").alias("shard")

    large_hosts = materialize(
        hosts.filter("shards > 1").select("host", "shards"), "large-hosts"
    )
    page_salt = pmod(xxhash64("page_id", "url", "html"), coalesce("shards", lit(1)))
    sharded_pages = lookup_join(
        pages, large_hosts, ["host"], spread_by="page_id"
    ).select(
        *pages.columns,
        compute_shard_id(page_salt),
        isnull("shards").alias("is_whole_host")
    )
    salted_hosts = hosts.withColumn(
        "number", explode(sequence(lit(0), col("shards") - 1))
    )
    host_shards = salted_hosts.select(
        "host", "host_pages", compute_shard_id(col("number"))
    )
    return sharded_pages, host_shards, min(num_shards, get_shuffle_partitions(pages))


def _parse_pages(pages: pa.RecordBatch) -> Columns:
    parsed = [
        extract_text_blocks(html.decode(errors="replace"))
        for html in to_utf8_bytes(pages["html"])
    ]
    return {
        **dict(zip(pages.schema.names, pages.columns)),
        "text": ["\n".join(blocks) for blocks, _ in parsed],
        "is_article": [is_article for _, is_article in parsed],
    }


class _ShardWordStream:
    """The concatenated words of a shard's pages, and the shingles to check for boilerplate."""

    def __init__(self, pages: pa.Table, width: int):
        self.width = width
        self.blocks = [
            text.split(b"\n") if text else [] for text in to_utf8_bytes(pages["text"])
        ]
        self.block_bounds = counts_to_offsets(list(map(len, self.blocks)))
        self.words = Words(Texts([block for page in self.blocks for block in page]))
        self.hosts = pages["host"].fill_null(0).to_numpy()
        self.firsts, hashes, counts = self.words.shingles(width)
        self.block = group_indices(counts)
        self.page = group_indices(np.diff(self.block_bounds))[self.block]
        self.strings = (hashes ^ mix(self.hosts.view(np.uint64))[self.page]).view(
            np.int64
        )

    @cached_property
    def ends(self) -> np.ndarray:
        """The exclusive end position of each shingle."""
        return np.minimum(self.firsts + self.width, self.words.bounds[self.block + 1])

    def suffix_array(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix order by the first ``width`` words, and the offsets of equal runs.

        Uses prefix doubling (Manber and Myers). Each host has a separate alphabet, and suffixes
        end at block boundaries. Only suffixes that start a shingle are included.
        """
        words = self.words
        hosts = np.repeat(
            self.hosts.view(np.uint64), np.diff(words.bounds[self.block_bounds])
        )
        remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(len(words))
        keys, depth = words.hashes ^ hosts, 1
        while depth < self.width:
            order = np.argsort(keys)
            ranks = np.empty(len(keys), np.int64)
            ranks[order] = np.cumsum(is_first(keys[order]))
            step = min(depth, self.width - depth)
            keys = (ranks << 32) | np.where(remaining > step, np.roll(ranks, -step), 0)
            depth += step
        keys = keys[self.firsts]
        order = np.argsort(keys)
        return order, run_offsets(keys[order])

    def find(self, shingles: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each matching shingle and its index in ``shingles``."""
        shingle_ids = (
            pc.index_in(self.strings, shingles.combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(shingle_ids >= 0)
        return positions, shingle_ids[positions]

    def pages_holding(
        self, positions: np.ndarray, shingle_ids: np.ndarray, num_shingles: int
    ) -> np.ndarray:
        """Count the distinct pages containing each shingle, given its occurrence positions."""
        pairs = np.sort((shingle_ids.astype(np.int64) << 32) | self.page[positions])
        return np.bincount(pairs[is_first(pairs)] >> 32, minlength=num_shingles)


@dataclass(frozen=True)
class _BoilerplateRemover:
    """The three passes over a shard: generate candidates, count them, then remove boilerplate."""

    width: int
    share: float
    article_share: float
    article_pages: int

    def nominate(self, pages: pa.Table) -> Columns:
        pages = pages.filter(pc.is_valid(pages["host"]))
        stream = _ShardWordStream(pages, self.width)
        order, offsets = stream.suffix_array()
        page_counts = stream.pages_holding(
            order, group_indices(np.diff(offsets)), len(offsets) - 1
        )
        _, host_indices, local_host_pages = np.unique(
            stream.hosts, return_inverse=True, return_counts=True
        )
        min_pages = min(self.share, self.article_share) * local_host_pages[host_indices]
        is_whole_host = pages["is_whole_host"].to_numpy()
        min_pages = np.where(is_whole_host, np.maximum(min_pages, 2), min_pages)
        representatives = order[offsets[:-1]]
        candidates = representatives[
            page_counts >= min_pages[stream.page[representatives]]
        ]
        return {
            "host": stream.hosts[stream.page[candidates]],
            "string": stream.strings[candidates],
        }

    def count(self, pages: pa.Table, candidates: pa.Table) -> Columns:
        page_counts = []
        if len(candidates):
            stream = _ShardWordStream(pages, self.width)
            page_counts = stream.pages_holding(
                *stream.find(candidates["string"]), len(candidates)
            )
        return {
            "host": candidates["host"],
            "string": candidates["string"],
            "pages": page_counts,
        }

    def extract(self, pages: pa.Table, repeated_shingles: pa.Table) -> Columns:
        texts = pages["text"]
        removed_counts = np.zeros(len(pages), np.int64)
        if len(repeated_shingles):
            stream = _ShardWordStream(pages, self.width)
            is_boilerplate = self._is_boilerplate(
                stream, pages["is_article"].to_numpy(), repeated_shingles
            )
            keep_masks = np.split(~is_boilerplate, stream.block_bounds[1:-1])
            texts = [
                b"\n".join(compress(*page)) for page in zip(stream.blocks, keep_masks)
            ]
            removed_counts = sum_by_group(is_boilerplate, stream.block_bounds)
        id_columns = {name: pages[name] for name in ("page_id", "url")}
        return {**id_columns, "text": texts, "n_template_blocks": removed_counts}

    def _is_boilerplate(
        self,
        stream: _ShardWordStream,
        is_article: np.ndarray,
        repeated_shingles: pa.Table,
    ) -> np.ndarray:
        positions, shingle_ids = stream.find(repeated_shingles["string"])
        page_counts = np.ones(len(stream.strings), np.int64)
        page_counts[positions] = repeated_shingles["pages"].to_numpy()[shingle_ids]
        rarest_counts = np.full(len(is_article), np.iinfo(np.int64).max)
        np.minimum.at(rarest_counts, stream.page, page_counts)

        page = stream.page[positions]
        host_pages = repeated_shingles["host_pages"].to_numpy()[shingle_ids]
        min_article_pages = np.maximum(
            self.article_share * host_pages, self.article_pages
        )
        min_pages = np.where(
            is_article[page], min_article_pages, self.share * host_pages
        )
        positions = positions[
            (page_counts[positions] >= min_pages)
            & (page_counts[positions] > rarest_counts[page])
        ]
        covered = span_coverage_mask(
            stream.firsts[positions], stream.ends[positions], len(stream.words)
        )
        return 2 * sum_by_group(covered, stream.words.bounds) > stream.words.counts

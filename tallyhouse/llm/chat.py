"""Formatting of conversations for training, with a loss mask aligned by character offsets.

Each conversation is rendered in full and tokenized once. The assistant's text spans are recorded
during rendering, and two binary searches over the token offsets map each span to a token range.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256
from itertools import accumulate, chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, floor, ifnull, lit, when

from tallyhouse.llm.arrays import counts_to_offsets, span_coverage_mask
from tallyhouse.llm.tasks import Columns, rows_to_columns, to_list_array, map_partitions
from tallyhouse.llm.texts import Texts, to_utf8_bytes
from tallyhouse.llm.tokens import OffsetEncoder, Vocabulary
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

Turn = tuple[str, str]
Span = tuple[int, int]

_CHARS_PER_BATCH = 1 << 20
_DIGESTS_PER_BATCH = 4096
_PART_SCHEMA = "conv_id long, section long, part int, is_whole boolean"
_RENDERED_SCHEMA = f"{_PART_SCHEMA}, formatted string"
_FORMATTED_SCHEMA = (
    f"{_RENDERED_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = f"{_PART_SCHEMA}, spoken binary, learned binary, counts array<long>"
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, loss_tokens long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``start``, role, ``body``, text and ``end``; each marker is one token.

    Within roles and texts, backslashes are doubled and a backslash is inserted after the first
    character of every marker and ``reserved`` control string from other formats. This escaping
    is lossless and prevents a text from injecting a turn.
    """

    start: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    learned_role: str = "assistant"

    @property
    def markers(self) -> tuple[str, ...]:
        """The strings that the tokenizer must treat as single tokens."""
        return self.start, self.body, self.end

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in the text."""
        return self._controls.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`. Also works on concatenated escaped texts."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn], learn_end: bool) -> tuple[str, list[Span]]:
        """Return the rendered conversation and the ordered character spans included in the loss."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.start}{self.escape(role)}{self.body}"
            escaped = self.escape(text)
            loss_chars = len(escaped) + learn_end * len(self.end)
            if role == self.learned_role and loss_chars:
                spans.append((offset + len(header), offset + len(header) + loss_chars))
            parts += header, escaped, self.end
            offset += len(header) + len(escaped) + len(self.end)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a string produced by :meth:`render` back into turns."""
        turns = (
            turn.removeprefix(self.start) for turn in formatted.split(self.end)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.body))) for turn in turns]

    @cached_property
    def _controls(self) -> re.Pattern:
        controls = (*self.markers, *self.reserved)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        return re.compile(
            "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        )


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    learn_end: bool = True,
    section_turns: int = 4096,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    The result has ``conv_id``, ``formatted``, ``input_ids`` and ``loss_mask``, which is true for
    the assistant's texts and, with ``learn_end``, for their end markers. The tokenizer must be
    lossless, as byte-level tokenizers are; markers missing from its vocabulary get new ids.

    Each conversation produces one row, flagged ``is_whole``, unless it is too long for one task.
    A conversation with more than ``section_turns`` rows starts a new ``section`` after that many
    turn numbers, and any conversation starts a new ``part`` after about a million characters.
    Splits only occur at turn boundaries, so they do not change the token ids.

    Null roles and texts are treated as empty. Ties in turn number are broken by role and text, null
    turn numbers sort last, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored, and empty input
    produces empty output.
    """
    text_cols = [
        ifnull(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")
    ]
    normalized_df = turns_df.select(
        col("conv_id").cast("long"), col("turn").cast("long"), *text_cols
    )
    size_flags_df = normalized_df.groupBy("conv_id").agg(
        (count("*") > section_turns).alias("is_long")
    )
    long_conversations_df = materialize(
        size_flags_df.filter("is_long"), "long-conversations"
    )
    section = when(col("is_long"), floor(col("turn") / section_turns)).otherwise(0)
    sectioned_df = lookup_join(
        normalized_df, long_conversations_df, ["conv_id"], spread_by="turn"
    ).select("conv_id", section.alias("section"), "is_long", "turn", "role", "text")
    sort_cols = map(asc_nulls_last, sectioned_df.columns)
    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        *sort_cols
    )
    vocabulary = Vocabulary.read(turns_df.sparkSession, tokenizer_path)
    return map_partitions(
        sorted_df,
        partial(_format_batches, vocabulary, template, learn_end),
        _FORMATTED_SCHEMA,
    )


def digest_conversations(
    examples_df: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode and hash each conversation from its ids and mask, to verify formatting was lossless.

    ``turns_sha256`` covers every turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text selected by the loss mask. Unsplit conversations are
    hashed before the shuffle. For split ones, the parts' texts are shuffled to the same partition
    and hashed incrementally in order.
    """
    vocabulary = Vocabulary.read(examples_df.sparkSession, tokenizer_path)
    parts_df = map_partitions(
        examples_df, partial(_decode_batches, vocabulary, template), _DECODED_SCHEMA
    )
    sort_cols = "conv_id", asc_nulls_last("section"), "part"
    return map_partitions(
        parts_df.repartition("conv_id").sortWithinPartitions(*sort_cols),
        _compute_digests,
        _DIGEST_SCHEMA,
    )


def loss_mask(offsets: np.ndarray, spans: Sequence[Span]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span, given ascending character offsets."""
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    start_indices = np.searchsorted(offsets[:, 1], starts, "right")
    return span_coverage_mask(
        start_indices, np.searchsorted(offsets[:, 0], ends, "left"), len(offsets)
    )


def _rows(pieces: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in pieces:
        yield from zip(*map(_column_values, batch.columns))


def _column_values(column: pa.Array) -> Iterable:
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return [text.decode(errors="replace") for text in to_utf8_bytes(column)]
    is_list = pa.types.is_list(column.type)
    return column.to_numpy(zero_copy_only=False) if is_list else column.to_pylist()


def _batch_by_size(items: Iterable, get_size) -> Iterator[list]:
    """Batch consecutive items, flushing each batch once it reaches ``_CHARS_PER_BATCH``."""
    batch, batch_chars = [], 0
    for item in items:
        batch.append(item)
        batch_chars += get_size(item) + 32
        if batch_chars >= _CHARS_PER_BATCH:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _format_batches(
    vocabulary: Vocabulary,
    template: ChatTemplate,
    learn_end: bool,
    pieces: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    def render_parts() -> Iterator[tuple]:
        for (*key, is_long), rows in groupby(_rows(pieces), itemgetter(0, 1, 2)):
            parts = _batch_by_size(
                (row[-2:] for row in rows), lambda turn: len(turn[0]) + len(turn[1])
            )
            for part_index, (turns, next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                is_whole = not (is_long or part_index or next_part)
                yield *key, part_index, is_whole, *template.render(turns, learn_end)

    encoder = vocabulary.offset_encoder(template.markers)
    for batch in _batch_by_size(render_parts(), lambda example: len(example[-2])):
        *_, texts, spans = zip(*batch)
        yield {
            **rows_to_columns(batch, _RENDERED_SCHEMA),
            **_encode_with_loss_mask(encoder, texts, spans),
        }


def _encode_with_loss_mask(
    encoder: OffsetEncoder, texts: Sequence[str], spans: Sequence[list[Span]]
) -> Columns:
    """Build token ids and loss masks for rendered conversations, using batch-relative offsets."""
    tokens, counts = encoder.encode(Texts([text.encode() for text in texts]))
    base_offsets = accumulate(map(len, texts), initial=0)
    loss_spans = [
        (base + start, base + end)
        for base, text_spans in zip(base_offsets, spans)
        for start, end in text_spans
    ]
    return {
        "input_ids": to_list_array(tokens[:, 0], counts_to_offsets(counts)),
        "loss_mask": to_list_array(
            loss_mask(tokens[:, 1:], loss_spans), counts_to_offsets(counts)
        ),
    }


def _decode_batches(
    vocabulary: Vocabulary, template: ChatTemplate, pieces: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    tokenizer = vocabulary.offset_encoder(template.markers).tokenizer
    decode = partial(tokenizer.decode, skip_special_tokens=False)

    def decode_part(is_whole: bool, ids: np.ndarray, mask: np.ndarray) -> tuple:
        formatted = decode(ids.tolist())
        turns = template.parse(formatted)
        loss_text = template.unescape(decode(ids[mask].tolist()))
        texts = (
            "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
            loss_text.encode(),
        )
        counts = [
            len(turns),
            len(loss_text),
            len(formatted),
            len(ids),
            np.count_nonzero(mask),
        ]
        return (
            is_whole,
            *(sha256(text).digest() if is_whole else text for text in texts),
            counts,
        )

    columns = ["conv_id", "section", "part", "is_whole", "input_ids", "loss_mask"]
    for batch in pieces:
        parts = _rows([batch.select(columns)])
        yield rows_to_columns(
            [(*part[:3], *decode_part(*part[3:])) for part in parts], _DECODED_SCHEMA
        )


def _compute_digests(pieces: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute digests per conversation. Unsplit ones arrive already hashed, split ones as text."""

    def compute_digest(conv_id: int | None, parts: Iterable[tuple]) -> tuple:
        turns_hasher = sha256()
        loss_hasher = sha256()
        totals = 0
        for *_, is_whole, turns_bytes, loss_bytes, counts in parts:
            if is_whole:
                return build_row(conv_id, turns_bytes, loss_bytes, counts)
            turns_hasher.update(turns_bytes)
            loss_hasher.update(loss_bytes)
            totals = totals + counts
        return build_row(conv_id, turns_hasher.digest(), loss_hasher.digest(), totals)

    def build_row(
        conv_id: int | None, turns_digest: bytes, loss_digest: bytes, counts: np.ndarray
    ) -> tuple:
        n_turns, loss_chars, *sizes = counts.tolist()
        return (
            conv_id,
            n_turns,
            turns_digest.hex(),
            loss_chars,
            loss_digest.hex(),
            *sizes,
        )

    digests = (
        compute_digest(*conversation)
        for conversation in groupby(_rows(pieces), itemgetter(0))
    )
    while batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield rows_to_columns(batch, _DIGEST_SCHEMA)

"""Format conversations as training texts with a loss mask, using columnar byte assembly.

A turn has five segments: start marker, role, separator, text and end marker. For each batch of
conversations, segment lengths and cumulative offsets are computed in NumPy, and each segment type
is scattered into one preallocated Arrow buffer. This avoids creating a Python string per turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitledger.llm.blocks import (
    DerivedRows,
    to_list_array,
    map_column,
    map_partitions,
    text_bytes,
    sanitize_text,
)
from pitledger.operators.lookup import lookup
from pitledger.operators.ordered import OrderedGroups
from pitledger.sources.scratch import checkpoint_to_parquet

PART_BYTES = 2**23

# Estimated bytes per turn beyond its role and text, covering memory overhead and markers.
_TURN_OVERHEAD = 64
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `start`, role, `separator`, text, `end` and a newline.

    Within roles and texts, backslashes are doubled and markers get a backslash after their first
    character. Markers therefore appear only as delimiters, and escaping is reversible.
    """

    start: str = "### "
    separator: str = ": "
    end: str = "</turn>"
    # Roles whose text is included in the loss mask.
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for marker in (self.start, self.separator, self.end):
            overlaps = any(
                marker.endswith(marker[:size]) for size in range(1, len(marker))
            )
            if len(marker) < 2 or "\\" in marker or overlaps:
                raise ValueError(
                    f"{marker!r} must have two characters or more, hold no backslash, "
                    "and not end as it begins"
                )

    def escape(self, values: pa.Array, *extra_markers: str) -> pa.Array:
        values = pc.replace_substring(values, "\\", "\\\\")
        for marker in (self.start, self.end, *extra_markers):
            values = pc.replace_substring(values, marker, f"{marker[0]}\\{marker[1:]}")
        return values

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn in a formatted text."""
        pos = 0
        while pos < len(formatted):
            if not formatted.startswith(self.start, pos):
                raise ValueError(f"no turn starts at character {pos}")
            sep_pos = formatted.index(self.separator, pos + len(self.start))
            end_pos = formatted.index(self.end, sep_pos + len(self.separator))
            role = formatted[pos + len(self.start) : sep_pos]
            yield unescape(role), unescape(
                formatted[sep_pos + len(self.separator) : end_pos]
            )
            pos = end_pos + len(self.end) + 1


DEFAULT_TEMPLATE = ChatTemplate()


def unescape(escaped: str) -> str:
    """Reverse the escaping applied to a role or text during formatting."""
    return _ESCAPE_PATTERN.sub(r"\1", escaped)


def _format_turns(conversations: pa.ListArray, template: ChatTemplate) -> DerivedRows:
    """Return the turn count, formatted text and loss spans for each list of turns."""
    turns = conversations.flatten()
    n_turns = conversations.value_lengths().to_numpy().astype(np.int64)
    turn_offsets = np.r_[0, n_turns.cumsum()]
    segments = [
        pa.repeat(template.start, len(turns)),
        template.escape(turns.field("role"), template.separator),
        pa.repeat(template.separator, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(f"{template.end}\n", len(turns)),
    ]
    n_segments, text_idx = len(segments), 3

    def compute_offsets(lengths: Iterable[pa.Array]) -> np.ndarray:
        """Return each segment's start offset in turn order, followed by the final end offset."""
        return np.r_[0, np.column_stack(list(lengths)).cumsum(dtype=np.int64)]

    byte_offsets = compute_offsets(map(pc.binary_length, segments))
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        source, bounds = text_bytes(segment)
        shifts = np.repeat(byte_offsets[i:-1:n_segments] - bounds[:-1], np.diff(bounds))
        output[shifts + np.arange(len(source))] = source
    text_offsets = pa.py_buffer(byte_offsets[turn_offsets * n_segments])
    texts = pa.LargeStringArray.from_buffers(len(conversations), text_offsets, buffer)

    char_offsets = compute_offsets(map(pc.utf8_length, segments))
    is_trained = pc.is_in(
        turns.field("role"), pa.array(template.trained_roles, pa.string())
    )
    trained = np.flatnonzero(is_trained)
    conv_starts = np.repeat(char_offsets[turn_offsets[:-1] * n_segments], n_turns)[
        trained
    ]
    span_bounds = [
        char_offsets[trained * n_segments + text_idx + i] - conv_starts for i in (0, 1)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    loss_spans = to_list_array(np.searchsorted(trained, turn_offsets), spans)
    return range(len(conversations)), [n_turns, texts, loss_spans]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as one text per conversation.

    Returns `conv_id`, `part`, `n_turns`, `text`, `loss_spans` and `is_split`. Each span gives the
    `start` and exclusive `end` of a trained turn's text, in code points. Conversations larger than
    `part_bytes` are split at turn boundaries into parts of about that size. Parts are formatted
    independently; concatenating them in `part` order gives the full text. Unsplit conversations
    have only part 0.

    Null roles and texts are treated as empty. Rows are sorted by `turn` (nulls last), then role,
    then text; duplicate rows are kept as separate turns. Rows with a null ID form one conversation.
    Other columns are ignored, and empty input gives empty output.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    rows = turns.select(
        F.struct("conv_id").alias("key"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    size = F.octet_length("role").cast("long") + F.octet_length("text") + _TURN_OVERHEAD
    fields = (
        "n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
    )

    def format_parts(parts: DataFrame, *, is_split: bool) -> DataFrame:
        grouped = parts.groupBy(F.col("key.conv_id").alias("conv_id"), "part").agg(
            F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
        )
        texts = map_column(
            grouped, "turns", partial(_format_turns, template=template), fields
        )
        return texts.withColumn("is_split", F.lit(is_split))

    sizes = rows.groupBy("key").agg(F.sum(size).alias("size"))
    oversized_keys = checkpoint_to_parquet(
        sizes.where(F.col("size") > part_bytes).select("key")
    )
    unsplit_rows = lookup(rows, oversized_keys, "key", how="left_anti")
    unsplit = format_parts(
        unsplit_rows.withColumn("part", F.lit(0).cast("long")), is_split=False
    )
    if oversized_keys.isEmpty():
        return unsplit
    # A unique tiebreaker lets even large numbers of duplicate rows be distributed across tasks.
    oversized = lookup(rows, oversized_keys, "key", how="left_semi")
    oversized = oversized.withColumn("serial", F.monotonically_increasing_id())
    cumsum = OrderedGroups.of(oversized, ["key"], [*sort_cols, "serial"]).scan(
        totals={"end": size}
    )
    parts = cumsum.rows.withColumn("part", F.floor((F.col("end") - size) / part_bytes))
    return unsplit.union(format_parts(parts, is_split=True))


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted texts and compute checksums for validation against the source.

    For each `conv_id`, returns `n_turns`, `turns_sha256` (over role, newline, text and newline per
    turn), `loss_chars` and `loss_sha256` (over the unescaped text in the loss mask), and
    `formatted_chars`. SHA-256 is sequential, so the parts of a split conversation are streamed
    through a single task in order; all other conversations are hashed without a shuffle.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id"))
        rows = (
            (conv_id, *_digest_conversation(group, template))
            for conv_id, group in conversations
        )
        for output_batch in batched(rows, 4096):
            yield list(zip(*output_batch, strict=True))

    fields = StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    split = formatted.where("is_split").repartition("conv_id")
    ordered = formatted.where("NOT is_split").union(
        split.sortWithinPartitions("conv_id", "part")
    )
    return map_partitions(
        ordered, digest_partition, StructType([formatted.schema["conv_id"], *fields])
    )

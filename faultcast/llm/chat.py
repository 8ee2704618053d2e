"""Render canonical turns as training text with a loss mask, in a format that can be parsed back losslessly."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit

from faultcast.errors import InvalidInputError
from faultcast.llm.arrays import batches_to_rows
from faultcast.llm.spans import Span

BLOCK_TURNS = 1024
PIECE_CHARS = 1 << 22
_PIECES_SCHEMA = (
    "conv_id bigint, block bigint, piece int, n_turns int, text string, "
    "loss_spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by inserting a backslash after the first character of every control string
    and before every backslash. This prevents text from injecting a turn, and unescaping restores the original.
    """

    opening: str = "<|"
    separator: str = "|>\n"
    closing: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise InvalidInputError(
                "A control string needs two characters and may hold no backslash."
            )
        for marker in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                marker.startswith(marker[i:]) for i in range(1, len(marker))
            )
            if overlaps_itself or not any(
                control in marker for control in self.controls
            ):
                raise InvalidInputError(
                    f"The marker {marker!r} must hold a control string and not end as it begins."
                )

    @cached_property
    def _escape_points(self) -> re.Pattern[str]:
        control_patterns = (
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"(?=\\)", *control_patterns]))

    def escape(self, text: str) -> str:
        """Escape control strings and backslashes in ``text``."""
        if "\\" not in text and not any(control in text for control in self.controls):
            return text
        return self._escape_points.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        """Remove the backslashes added by ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, list[Span]]:
        """Return the formatted text and its loss spans, the code point ranges of text from ``trained_roles``."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts += [header, body, self.closing]
            offset += len(header) + len(body) + len(self.closing)
        return "".join(parts), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text back into ``(role, text)`` pairs."""
        position = 0
        while position < len(formatted):
            role_start = position + len(self.opening)
            role_end = formatted.find(self.separator, role_start)
            text_start = role_end + len(self.separator)
            text_end = formatted.find(self.closing, text_start)
            if min(role_end, text_end) < 0 or not formatted.startswith(
                self.opening, position
            ):
                raise InvalidInputError(
                    f"No whole turn begins at character {position}."
                )
            yield self.unescape(formatted[role_start:role_end]), self.unescape(
                formatted[text_start:text_end]
            )
            position = text_end + len(self.closing)


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Render the canonical ``turns`` of each ``conv_id``, ordered by the integer ``turn`` column.

    The output columns are ``conv_id``, ``block``, ``piece``, ``n_turns``, ``text`` and ``loss_spans``. A
    typical conversation produces one row. Very large ones are split at turn boundaries into blocks of
    ``block_turns`` turn numbers, rendered by separate tasks, and then into pieces of about ``piece_chars``
    characters. Concatenating ``text`` in block and piece order gives the full conversation.

    Null turn numbers sort last, and ties are broken by role and text. Duplicate records produce
    duplicate turns. Null ids are grouped into one conversation, and records without turns are dropped.
    Empty input returns no rows, and other columns are ignored.
    """
    block = coalesce(expr(f"turn div {block_turns}"), lit(2**63 - 1))
    return (
        records.select(
            col("conv_id").cast("bigint"), block.alias("block"), "turn", "turns"
        )
        .filter(F.size("turns") > 0)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", asc_nulls_last("turn"), "turns")
        .select("conv_id", "block", "turns.role", "turns.text")
        .mapInArrow(
            partial(_render_partition, template=template, piece_chars=piece_chars),
            _PIECES_SCHEMA,
        )
    )


def _render_partition(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, piece_chars: int
) -> Iterator[pa.RecordBatch]:
    def render_pieces() -> Iterator[tuple[tuple, int]]:
        for key, records in groupby(batches_to_rows(batches), itemgetter(0, 1)):
            turns = (turn for *_, roles, texts in records for turn in zip(roles, texts))
            sized_turns = ((turn, 1 + sum(map(len, turn))) for turn in turns)
            for piece_index, piece in enumerate(
                _batch_by_size(sized_turns, piece_chars)
            ):
                text, spans = template.render(piece)
                yield (*key, piece_index, len(piece), text, spans), len(text)

    int_fields = {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "piece": pa.int32(),
        "n_turns": pa.int32(),
    }
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    row_type = pa.struct(
        int_fields | {"text": pa.string(), "loss_spans": pa.list_(span_type)}
    )
    return (
        pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
        for rows in _batch_by_size(render_pieces(), PIECE_CHARS)
    )


def _batch_by_size(
    sized_items: Iterable[tuple[tuple, int]], target_size: int
) -> Iterator[list[tuple]]:
    """Group consecutive items into batches, flushing each once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch

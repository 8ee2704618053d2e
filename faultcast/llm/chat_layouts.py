"""Normalize chat records with different layouts into canonical turns.

Each record is a JSON object, and its schema fingerprint is the hash of its set of nested field paths.
The fingerprint selects a layout, which declares the fields that contain roles and texts. Paths
separate field names with ``.`` and mark arrays with ``[]``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, to_json

from faultcast.llm.arrays import apply_in_slices
from faultcast.llm.frames import sanitize_text, with_fields

# Maximum size of each task's fingerprint-to-layout cache.
_MAX_CACHE_ENTRIES = 100_000


@dataclass(frozen=True)
class TurnSpec:
    """Rule that extracts one turn per record, or per value at the path ``each``. Other paths are relative to it."""

    # Non-empty values at these paths are joined with blank lines.
    text: tuple[str, ...]
    # Either a constant role or the path to read the role from.
    role: str = ""
    role_at: str | None = None
    each: str = ""
    # Optional turns are skipped when their text is empty.
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """Turn extraction rules for records that contain all the paths in ``requires``."""

    name: str
    requires: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def convert(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield a record's ``(role, text)`` pairs in order. Null or missing values are treated as empty."""
        for spec in self.turns:
            for item in _values_at(record, spec.each):
                role = (
                    spec.role
                    if spec.role_at is None
                    else _text_at(item, [spec.role_at])
                )
                text = _text_at(item, spec.text)
                if text or not spec.optional:
                    yield self.role_names.get(role, role), text


def _build_qa_layout(
    name: str, question_paths: tuple[str, ...], answer_path: str
) -> Layout:
    return Layout(
        name,
        (question_paths[0], answer_path),
        (
            _SYSTEM_TURN,
            TurnSpec(question_paths, "user"),
            TurnSpec((answer_path,), "assistant"),
        ),
    )


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system", optional=True)

# Common layouts of public chat and instruction datasets. The first match is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            _SYSTEM_TURN,
            TurnSpec(("content", "content[].text"), role_at="role", each="messages[]"),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM_TURN, TurnSpec(("value",), role_at="from", each="conversations[]")),
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "authored_message",
        ("message.author.role", "message.content.parts"),
        (TurnSpec(("content.parts[]",), role_at="author.role", each="message"),),
    ),
    _build_qa_layout("instruction_output", ("instruction", "input"), "output"),
    _build_qa_layout("instruction_response", ("instruction", "context"), "response"),
    _build_qa_layout("prompt_completion", ("prompt",), "completion"),
    _build_qa_layout("prompt_response", ("prompt",), "response"),
    _build_qa_layout("question_answer", ("question",), "answer"),
    Layout("single_turn", ("role", "text"), (TurnSpec(("text",), role_at="role"),)),
)


def with_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
    record_col: str = "record",
) -> DataFrame:
    """Add each record's ``fingerprint``, ``layout`` name and ``turns`` (``role``, ``text``) as columns.

    ``record_col`` names a JSON string or struct column. ``pinned`` overrides the layout for specific
    fingerprints. Records that match no layout are kept, with null layout and turns; counting them by
    fingerprint shows which layouts are missing. Null or malformed records are treated as having no paths.
    This is a row-wise transformation: duplicates are preserved, empty input stays empty, and existing
    columns with the same name as an output column are replaced.
    """
    pinned = dict(pinned or {})

    @arrow_udf(
        "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
    )
    def normalize_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        row_type = pa.struct(
            {
                "fingerprint": pa.string(),
                "layout": pa.string(),
                "turns": pa.list_(turn_type),
            }
        )
        layout_cache: dict[str, Layout | None] = {}

        def convert(text: str) -> tuple:
            parsed, paths = _parse_record(text)
            fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                if len(layout_cache) >= _MAX_CACHE_ENTRIES:
                    layout_cache.clear()
                matching_layouts = (
                    layout for layout in layouts if paths.issuperset(layout.requires)
                )
                layout_cache[fingerprint] = pinned.get(fingerprint) or next(
                    matching_layouts, None
                )
            layout = layout_cache[fingerprint]
            return (
                fingerprint,
                layout and layout.name,
                layout and list(layout.convert(parsed)),
            )

        for texts in batches:
            yield apply_in_slices(
                lambda chunk: pa.array(
                    [convert(text) for text in chunk.to_pylist()], row_type
                ),
                texts,
            )

    is_string = records.select(record_col).dtypes[0][1] == "string"
    json_col = (
        col(record_col)
        if is_string
        else to_json(record_col, {"ignoreNullFields": "false"})
    )
    return with_fields(
        records, normalize_records.asNondeterministic()(sanitize_text(json_col))
    )


def _parse_record(text: str) -> tuple[Any, set[str]]:
    try:
        parsed = json.loads(text)
        return parsed, set(_iter_paths(parsed, ""))
    except (ValueError, RecursionError):
        return None, set()


def _iter_paths(value: Any, prefix: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            path = f"{prefix}.{name}" if prefix else name
            yield path
            yield from _iter_paths(child, path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_paths(child, f"{prefix}[]")


def _values_at(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return [value for value in values if value is not None]


def _text_at(item: Any, paths: Sequence[str]) -> str:
    values = (
        value
        for path in paths
        for value in _values_at(item, path)
        if not isinstance(value, (dict, list))
    )
    text = "\n\n".join(
        value if isinstance(value, str) else json.dumps(value)
        for value in values
        if value != ""
    )
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return text.encode(errors="replace").decode()

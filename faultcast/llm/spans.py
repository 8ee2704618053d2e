"""Utilities for text spans, represented as half-open ``(start, end)`` intervals."""

from __future__ import annotations

from collections.abc import Iterable
from typing import AnyStr

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def replace_spans(text: AnyStr, spans: Iterable[Span], replacement: AnyStr) -> AnyStr:
    """Merge the spans, then replace each one in ``text`` with ``replacement``."""
    segments, position = [], 0
    for start, end in merge_spans(spans):
        segments.append(text[position:start])
        position = end
    return replacement.join([*segments, text[position:]])

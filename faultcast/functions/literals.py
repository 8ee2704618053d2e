"""Literals for expressions built as SQL strings.

Expressions that repeat per metric or feature are built as strings, because building a ``Column``
costs several JVM calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def text_literal(text: str) -> str:
    """Return SQL for an arbitrary string. Names come from the data, so they are hex-encoded to prevent SQL injection."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def number_literal(number: float | None) -> str:
    """Return SQL for a double without loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if number is None
        else f"CAST('{float(number)!r}' AS DOUBLE)"
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return expr(f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)")


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return expr(
        f"CAST(array({', '.join(map(number_literal, values))}) AS ARRAY<DOUBLE>)"
    )

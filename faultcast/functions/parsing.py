"""Strict parsers for raw sample text that return null for invalid input instead of raising.

Parsing dominates the cost of most jobs, mainly through regex matching and trimming. Each parser therefore
has a fast path that detects common formats with a few comparisons, and falls back to full parsing otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    instr,
    lit,
    lpad,
    nanvl,
    octet_length,
    regexp_extract,
    rpad,
    substring,
    timestamp_micros,
    try_to_timestamp,
    when,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = f"[{WHITE_SPACE}]*+"
# The capture groups are the local time and the UTC offset.
_TIMESTAMP_PATTERN = (
    rf"\A{_PADDING}((?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)"
    rf"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?{_PADDING}\z"
)
_DECIMAL_PATTERN = (
    rf"\A{_PADDING}([+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?){_PADDING}\z"
)
_TIME_RANGE = ("0001-01-01 00:00:00Z", "9999-12-31 23:59:59.999999Z")

# The suffix allowed after the seconds on the fast path.
_FRACTION_AND_ZONE_PATTERN = r"\A(?:\.\d{1,6}+)?+(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    is_trimmed = text.between("!", "~") & _byte_substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN and +inf above every finite reading."""
    return when(F.abs(number) < float("inf"), number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None).cast("double"))


def coerce_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse an ISO 8601 timestamp. Values without a zone are UTC, regardless of the session time zone.

    ``pattern`` is a Spark datetime pattern for collectors that write UTC times in another format. If it
    is given, only that format is accepted. In both cases, valid years are 1 to 9999.
    """
    if pattern is not None:
        parsed = try_to_timestamp(concat(strip(text), lit("Z")), lit(pattern + "X"))
        return when(
            parsed.between(*(lit(bound).cast("timestamp") for bound in _TIME_RANGE)),
            parsed,
        )

    local_as_utc = concat(
        regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("Z")
    ).try_cast("timestamp")
    offset = lpad(regexp_extract(text, _TIMESTAMP_PATTERN, 2), 6, "+00:00").cast(
        "interval hour to minute"
    )

    # With the separators at these positions, the cast succeeds only if all digits up to the minutes are present.
    is_fast_path = (text >= "1") & (instr(text, "-") == 5) & (instr(text, ":") == 14)
    has_seconds = (_byte_substring(text, 17, 1) == ":") & _byte_substring(
        text, 19, 1
    ).between("0", "9")
    since_epoch = _byte_substring(text, 1, 19).try_cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    micros = since_epoch.cast("long") * 1_000_000 + _fraction_and_zone_micros(text)
    return coalesce(
        when(is_fast_path & has_seconds, timestamp_micros(micros)),
        local_as_utc - offset,
    )


def _fraction_and_zone_micros(text: Column) -> Column:
    """Return the microseconds to add for a fast-path timestamp's fraction and UTC offset, or null if invalid.

    This avoids the per-row time zone lookup in Spark's cast.
    """
    suffix = _byte_substring(text, 20, 16)
    is_utc = text.endswith("Z")
    fraction_digits = _byte_substring(
        text, 21, octet_length(text) - when(is_utc, 21).otherwise(26)
    )
    fraction_micros = when(
        suffix.startswith("."), rpad(fraction_digits, 6, "0").try_cast("int")
    ).otherwise(0)
    offset_minutes = _byte_substring(text, -5, 2).try_cast(
        "long"
    ) * 60 + _byte_substring(text, -2, 2).try_cast("long")
    to_utc_micros = offset_minutes * when(suffix.contains("-"), 60_000_000).otherwise(
        -60_000_000
    )
    adjustment_micros = fraction_micros + when(is_utc, 0).otherwise(to_utc_micros)
    return when(suffix.isin("", "Z"), 0).when(
        suffix.rlike(_FRACTION_AND_ZONE_PATTERN), adjustment_micros
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign, point and exponent. Values that overflow a double become infinite."""
    # Spark's cast also accepts words, hex and type suffixes, so the fast path requires a digit at both ends.
    is_hexadecimal = text.startswith("0x") | text.startswith("0X")
    is_fast_path = (
        (text >= "0")
        & (text < ":")
        & ~is_hexadecimal
        & _byte_substring(text, -1, 1).between("0", "9")
    )
    return (
        when(is_fast_path, text)
        .otherwise(regexp_extract(text, _DECIMAL_PATTERN, 1))
        .try_cast("double")
    )


def coerce_numeric(text: Column) -> Column:
    """Parse ``text`` as a decimal number, returning null if it is invalid or not finite."""
    return finite_or_null(parse_decimal(text))


def _byte_substring(text: Column, start: int, length: Column | int) -> Column:
    """Extract a substring by byte offset, which avoids scanning for character boundaries."""
    return substring(text.cast("binary"), start, length).cast("string")

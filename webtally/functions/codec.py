"""Conversions between stored counter text and the 8-byte counter encoding.

Counters are kept as 8-byte big-endian two's-complement integers; reports and
cells hold decimal text. Both directions are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webtally.functions.columns import col_of

#: Decimal counter text that is converted: optional minus and 1 to 18 digits.
COUNTER_TEXT_PATTERN = r"^-?[0-9]{1,18}\z"


def counter_text_to_long(text: str | Column) -> Column:
    """Decimal counter text as BIGINT, NULL when it is not counter text."""
    t = col_of(text)
    return F.when(t.rlike(COUNTER_TEXT_PATTERN), t.try_cast("long"))


def long_to_counter_bytes(n: str | Column) -> Column:
    """BIGINT as its 8-byte big-endian two's-complement encoding (BINARY)."""
    return F.unhex(long_to_counter_hex(n))


def long_to_counter_hex(n: str | Column) -> Column:
    """BIGINT as 16 upper-case hex digits of its two's-complement encoding."""
    return F.lpad(F.hex(col_of(n).cast("long")), 16, "0")


def counter_hex_to_long(h: str | Column) -> Column:
    """16 hex digits of a two's-complement counter back to BIGINT."""
    return F.conv(col_of(h), 16, -10).cast("long")


def counter_bytes_to_long(b: str | Column) -> Column:
    """An 8-byte counter (BINARY) back to BIGINT."""
    return counter_hex_to_long(F.hex(col_of(b)))

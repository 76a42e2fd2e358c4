"""Token splitting with the semantics of Java's ``String.split(",")``.

A line is split on every comma and trailing empty tokens are dropped: an empty
line gives one empty token, a line of only commas gives none, and inner or
leading empty tokens are kept. Tokens are not trimmed, case-folded or
normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webtally.functions.columns import col_of, literal_regex


def token_array(line: str | Column, sep: str = ",") -> Column:
    """ARRAY<STRING> of the tokens of ``line``."""
    c = col_of(line)
    trimmed = F.regexp_replace(c, "(" + literal_regex(sep) + ")+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, literal_regex(sep), -1))
    )

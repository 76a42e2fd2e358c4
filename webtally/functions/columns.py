"""Column expressions for fields, times, keys and micro-batch buckets.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations accepted in access-log times, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

#: Access-log time without its offset: one- or two-digit day, capitalised
#: three-letter month, four-digit year, two-digit hour, minute and second.
LOG_TIME_PATTERN = (
    r"^([0-9]{1,2})/(" + "|".join(MONTHS) + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
)

#: Forum event time: yyyy-MM-dd HH:mm:ss.
EVENT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

#: An ISO calendar date, yyyy-MM-dd.
DAY_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"

#: Optional minus sign and decimal digits.
SIGNED_DIGITS = r"^-?[0-9]+\z"
#: Decimal digits only.
DIGITS = r"^[0-9]+\z"

#: Seconds in the default micro-batch interval of the traffic jobs.
BATCH_SECONDS = 5


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Characters with a meaning in Java regular expressions.
REGEX_SPECIAL = ".$|()[]{}^?*+\\"


def literal_regex(sep: str) -> str:
    """A Java regular expression that matches ``sep`` literally.

    A single ordinary character is returned as is, which lets Java's split take
    its no-regex fast path.
    """
    if len(sep) == 1 and sep not in REGEX_SPECIAL:
        return sep
    return r"\Q" + sep + r"\E"


def fields(line: str | Column, sep: str) -> Column:
    """All fields of a delimited line; trailing empty fields are kept."""
    return F.split(col_of(line), literal_regex(sep), -1)


def field_at(line: str | Column, index: int, sep: str) -> Column:
    """Field ``index`` (0-based) of a delimited line, or NULL past the end."""
    return F.get(fields(line, sep), index)


def leading_field(line: str | Column, sep: str = "\t") -> Column:
    """Text before the first ``sep``, or the whole line when there is none."""
    return F.substring_index(col_of(line), sep, 1)


def _parts(text: Column, sep: str) -> Column:
    # Single-character separators: Java's split takes its no-regex path.
    return F.split(text, literal_regex(sep), -1)


def _clock_interval(clock: Column) -> tuple[Column, Column]:
    """(valid, interval) of an ``HH:mm:ss`` text already checked for shape."""
    parts = _parts(clock, ":")
    h, m, sec = (F.get(parts, i).try_cast("int") for i in range(3))
    return (h < 24) & (m < 60) & (sec < 60), F.make_dt_interval(F.lit(0), h, m, sec)


def parse_log_time(text: str | Column) -> Column:
    """Wall time of an access-log time ``d/MMM/yyyy:HH:mm:ss [+zzzz]``.

    The offset after the first space is ignored; the result is the time as
    written (TIMESTAMP_NTZ). Impossible dates, full month names, lower-case
    months and malformed text give NULL instead of failing. One pattern test
    guards the exact shape; the calendar date is then checked by a date parse
    and the clock by range tests, with no time-zone conversion anywhere.
    """
    t = F.substring_index(col_of(text), " ", 1)
    day = F.try_to_date(F.substring_index(t, ":", 1), "d/MMM/yyyy")
    clock_ok, clock = _clock_interval(F.substring_index(t, ":", -3))
    return F.when(t.rlike(LOG_TIME_PATTERN) & clock_ok, day.cast("timestamp_ntz") + clock)


def utc_offset_text(text: str | Column) -> Column:
    """Text after the first space of a log time, or NULL without a space."""
    c = col_of(text)
    return F.when(F.instr(c, " ") > 0, F.regexp_extract(c, r"(?s)^[^ ]* (.*)\z", 1))


def parse_event_time(text: str | Column) -> Column:
    """Wall time of ``yyyy-MM-dd HH:mm:ss`` (TIMESTAMP_NTZ); NULL unless a real date-time."""
    t = col_of(text)
    day = F.try_to_date(F.substring_index(t, " ", 1), "yyyy-MM-dd")
    clock_ok, clock = _clock_interval(F.substring_index(t, " ", -1))
    return F.when(t.rlike(EVENT_TIME_PATTERN) & clock_ok, day.cast("timestamp_ntz") + clock)


def parse_day(text: str | Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else NULL."""
    t = col_of(text)
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def offset_seconds(offset: str | Column) -> Column:
    """Seconds east of UTC for an offset written ``+hhmm`` / ``-hhmm``; NULL if malformed."""
    o = col_of(offset)
    pattern = r"^([+-])([0-9]{2})([0-9]{2})\z"
    sign = F.when(F.regexp_extract(o, pattern, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(o, pattern, 2).cast("int")
    minutes = F.regexp_extract(o, pattern, 3).cast("int")
    ok = o.rlike(pattern) & (minutes < 60) & (hours <= 18)
    return F.when(ok, sign * (hours * 3600 + minutes * 60))


def ntz_epoch_micros(wall: str | Column) -> Column:
    """Microseconds since the epoch of a wall time read as if it were UTC."""
    w = col_of(wall)
    days = F.unix_date(F.to_date(w)).cast("long")
    minutes = (F.hour(w) * 60 + F.minute(w)).cast("long")
    micros_in_minute = (F.date_part(F.lit("SECOND"), w) * 1_000_000).cast("long")
    return days * 86_400_000_000 + minutes * 60_000_000 + micros_in_minute


def decimal_long(text: str | Column) -> Column:
    """Optional minus and decimal digits that fit 64 bits, as BIGINT; else NULL."""
    t = col_of(text)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("long"))


def digits_int(text: str | Column) -> Column:
    """Decimal digits (no sign) as INT, NULL when not digits or out of range."""
    t = col_of(text)
    return F.when(t.rlike(DIGITS), t.try_cast("int"))


def digits_long(text: str | Column) -> Column:
    """Decimal digits (no sign) as BIGINT, NULL when not digits or out of range."""
    t = col_of(text)
    return F.when(t.rlike(DIGITS), t.try_cast("long"))


def batch_of(ts: str | Column, seconds: int = BATCH_SECONDS) -> Column:
    """Micro-batch number of an instant: floor(epoch seconds / ``seconds``)."""
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def compose_key(*parts: str | Column, sep: str = "+") -> Column:
    """Composite row key: non-null parts joined by ``sep``."""
    return F.concat_ws(sep, *[col_of(p) for p in parts])


def split_key(key: str | Column, seps: tuple[str, ...] = ("+", "_")) -> Column:
    """Leading part of a composite key: text before the first of ``seps``."""
    return F.regexp_extract(col_of(key), "^([^" + "".join("\\" + s for s in seps) + "]*)", 1)


def default_user(user: str | Column, missing: int = -1) -> Column:
    """A user id with absent users mapped to ``missing`` (all anonymous users as one)."""
    return F.coalesce(col_of(user), F.lit(missing).cast("long"))


def format_day(day: str | Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(col_of(day), "yyyy-MM-dd")


def format_second(ts: str | Column) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(col_of(ts), "yyyy-MM-dd HH:mm:ss")


def decode_utf8(b: str | Column) -> Column:
    """Message bytes as text (NULL stays NULL)."""
    return col_of(b).cast("string")

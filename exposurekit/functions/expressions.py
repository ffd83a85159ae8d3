"""Column expressions of the exposure pipeline.

All of these compile to JVM expressions inside whole-stage code generation;
none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "OPEN_END",
    "OPEN_END_TEXTS",
    "REGION_ALIASES",
    "UNKNOWN",
    "UNKNOWN_KEY",
    "STREAMING_SPOT_START",
    "ntz_lit",
    "is_current",
    "trim_spaces",
    "region_alias",
    "or_unknown",
    "whole_seconds_between",
    "watched_fraction",
    "contains_like",
    "customer_number_candidate",
    "week_start",
    "local_time",
    "hour_start",
    "second_text",
    "utc_date",
    "packed_id",
    "unpacked_id",
]

# End date that marks the current version of a versioned dimension row.
OPEN_END = dt.date(2099, 12, 31)
# The two text spellings of that end date found in CRM tables.
OPEN_END_TEXTS = ("2099-12-31", "2099/12/31")
# Sales-region spellings of customers mapped to the client master's spelling.
REGION_ALIASES = {"STLOUIS": "SAINTLOUIS"}
# Text written for an unknown attribute, and the key value meaning "unknown".
UNKNOWN = "-1"
UNKNOWN_KEY = -1
# Spot start written for streaming rows, which have none: epoch second -1.
STREAMING_SPOT_START = dt.datetime(1969, 12, 31, 23, 59, 59)

# Anchor for whole-second arithmetic on timestamp_ntz values; far enough in the
# past that truncation toward zero equals flooring for every real timestamp.
_SECOND_ANCHOR_TEXT = "0001-01-01 00:00:00"


def ntz_lit(value: dt.datetime) -> Column:
    """A timestamp_ntz literal, built from text so no time zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_current(end_col: str | Column, open_end: dt.date = OPEN_END) -> Column:
    """True for the current version of a row: its end date is the open end date."""
    c = F.col(end_col) if isinstance(end_col, str) else end_col
    return c == F.lit(open_end)


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing spaces (only the space character)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def region_alias(c: str | Column, aliases: dict[str, str] | None = None) -> Column:
    """Map customer region spellings to the client master's; others unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    aliases = REGION_ALIASES if aliases is None else aliases
    out = col
    for raw, alias in aliases.items():
        out = F.when(col == F.lit(raw), F.lit(alias)).otherwise(out)
    return out


def or_unknown(c: str | Column) -> Column:
    """Replace a NULL text with the unknown marker '-1'."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(UNKNOWN))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds between two timestamps, each truncated to the whole second first.

    From 0.9 s to 1.1 s this gives 1: it counts second boundaries crossed.
    Timestamps are timestamp_ntz values, whose difference never depends on the session time zone.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    anchor = F.lit(_SECOND_ANCHOR_TEXT).cast("timestamp_ntz")
    since_anchor = [(c - anchor).cast("interval second").cast("bigint") for c in (e, s)]
    return since_anchor[0] - since_anchor[1]


def watched_fraction(seconds: str | Column, length: str | Column) -> Column:
    """seconds / length as decimal(18,6), rounded half up; NULL on a NULL or zero length.

    Not clamped: negative tuning or tuning longer than the ad is kept as is.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    n = F.col(length) if isinstance(length, str) else length
    ratio = s.cast("decimal(20,0)") / n.cast("decimal(10,0)")
    return F.when(n != 0, F.round(ratio, 6)).cast("decimal(18,6)")


def contains_like(text: str | Column, needle: str | Column) -> Column:
    """``text LIKE '%' || needle || '%'`` with a per-row needle.

    '_' and '%' inside the needle stay wildcards, a backslash is literal, an
    empty needle matches any non-NULL text and a NULL needle matches nothing.
    """
    t = F.col(text) if isinstance(text, str) else text
    n = F.col(needle) if isinstance(needle, str) else needle
    escaped = F.replace(n, F.lit("\\"), F.lit("\\\\"))
    return F.like(t, F.concat(F.lit("%"), escaped, F.lit("%")))


def customer_number_candidate(c: str | Column, terminator: str = "end") -> Column:
    """Customer number hidden at the end of a free-text advertiser id or name.

    Drops at most one non-alphanumeric ASCII character at each end, then takes
    the trailing run of characters other than space, '_' and '-'; NULL when
    there is none.  ``terminator="end"`` anchors at the end of the text; any
    other value is used literally as the anchor (the default of the name
    route is the literal '&&').
    """
    col = F.col(c) if isinstance(c, str) else c
    anchor = r"\z" if terminator == "end" else _regex_literal(terminator)
    stripped = F.regexp_replace(col, F.lit(r"^[^0-9a-zA-Z]|[^0-9a-zA-Z]" + anchor), F.lit(""))
    return F.regexp_substr(stripped, F.lit(r"[^ _-]+" + anchor))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a UTC timestamp_ntz."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def week_start(d: str | Column) -> Column:
    """Monday on or before the date (Monday-to-Sunday weeks)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_sub(col, (F.dayofweek(col) + 5) % 7)


def local_time(ts: str | Column, offset_hours: str | Column) -> Column:
    """UTC timestamp shifted by a zone's UTC offset in hours (negative west of UTC)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    o = F.col(offset_hours) if isinstance(offset_hours, str) else offset_hours
    return t + F.make_dt_interval(F.lit(0), o)


def hour_start(ts: str | Column) -> Column:
    """Start of the hour of a timestamp_ntz, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(t))


def second_text(ts: str | Column) -> Column:
    """A timestamp_ntz as ``yyyy-MM-dd HH:mm:ss``, the fraction of the second dropped."""
    return F.substring((F.col(ts) if isinstance(ts, str) else ts).cast("string"), 1, 19)


def packed_id(text: str | Column) -> Column:
    """An id as bytes that ``unpacked_id`` turns back: half its length if it is all lower-case hexadecimal digits.

    Household ids are 32 such digits, and most of what an exposure weighs where it is shuffled.
    """
    c = F.col(text) if isinstance(text, str) else text
    digits = F.unhex(c)
    return F.when(F.lower(F.hex(digits)) == c, F.concat(F.lit(b"\x00"), digits)).otherwise(
        F.concat(F.lit(b"\x01"), c.cast("binary"))
    )


def unpacked_id(packed: str | Column) -> Column:
    """The id that ``packed_id`` packed."""
    c = F.col(packed) if isinstance(packed, str) else packed
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x00"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))

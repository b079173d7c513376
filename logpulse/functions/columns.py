"""Column expressions shared by the log metrics.

Everything here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so the work stays inside whole-stage code generation
and never goes through Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations of the log timestamp, in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

IPV4_MAX = 4294967295


def month_number(name: Column) -> Column:
    """1..12 for an English month abbreviation (any case), else NULL."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(name))
    return F.when(pos > 0, pos.cast("int"))


def timestamp_from_parts(day: Column, month: Column, year: Column,
                         hour: Column, minute: Column, second: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` from text parts, NULL unless it is a real time.

    The zone offset of the log is ignored on purpose, and building the value
    from its parts keeps the result independent of the session time zone
    (no daylight-saving gap can move it).
    """
    text = F.concat(year, F.lit("-"), month_number(month).cast("string"), F.lit("-"), day, F.lit(" "), hour, F.lit(":"), minute, F.lit(":"), second)
    return F.when(year != "0000", text.try_cast("timestamp_ntz"))


# d/Mon/yyyy:HH:MM:SS, as written between the brackets of a log line.
LOG_TIME_PATTERN = r"([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def log_time_parts(text: Column, with_offset: bool = True) -> Column:
    """The six text parts of ``d/Mon/yyyy:HH:MM:SS`` (all empty when the text
    does not have that form), from one regex pass."""
    pattern = "^(?:" + LOG_TIME_PATTERN + (r" (?s:.+)" if with_offset else "") + r"\z|(?s:.*))"
    return F.split(F.regexp_replace(text, pattern, "$1/$2/$3/$4/$5/$6"), "/", 6)


def timestamp_from_part_array(parts: Column) -> Column:
    """:func:`timestamp_from_parts` over an array from :func:`log_time_parts`."""
    return timestamp_from_parts(*[parts.getItem(i) for i in range(6)])


def log_timestamp(text: Column, with_offset: bool = True) -> Column:
    """Parse ``d/Mon/yyyy:HH:MM:SS`` (followed by a space and an offset when
    ``with_offset``) into ``timestamp_ntz``; NULL when it is not a real time.

    One regex pass rewrites the six parts into a ``/``-joined string, which
    is then split; a text that does not match yields empty parts.
    """
    pattern = "^(?:" + LOG_TIME_PATTERN + (r" (?s:.+)" if with_offset else "") + r"\z|(?s:.*))"
    parts = F.split(F.regexp_replace(text, pattern, "$1/$2/$3/$4/$5/$6"), "/", 6)
    return timestamp_from_parts(*[parts.getItem(i) for i in range(6)])


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` wall-clock value.

    Built from its date and time fields, so no session time zone (and no
    daylight-saving change) enters the arithmetic.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Inverse of :func:`epoch_seconds`."""
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds.cast("decimal(18,6)"))


def ip_to_long(ip: Column) -> Column:
    """Numeric IPv4 ``a*2^24 + b*2^16 + c*2^8 + d`` for a dotted quad of
    decimal numbers each 0..255; NULL for IPv6, user names and junk."""
    octets = [F.split_part(ip, F.lit("."), F.lit(i)).try_cast("int") for i in range(1, 5)]
    in_range = None
    for o in octets:
        cond = o.isNotNull() & (o >= 0) & (o <= 255)
        in_range = cond if in_range is None else (in_range & cond)
    value = (octets[0].cast("bigint") * 16777216 + octets[1].cast("bigint") * 65536
             + octets[2].cast("bigint") * 256 + octets[3].cast("bigint"))
    return F.when(ip.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$") & in_range, value)


def profile_id(url: Column, mode: str) -> Column:
    """The profile a URL concerns, as ``id<digits>``, or NULL.

    ``exact``: the URL is ``/id<digits>`` and nothing else.
    ``suffix``: the URL ends with ``/id<digits>``.
    ``anywhere``: the digits after the last ``/id`` that is followed by a digit.
    Matching is case-sensitive and digits are kept as written.
    """
    if mode == "exact":
        pattern = r"^/(id[0-9]+)\z"
    elif mode == "suffix":
        pattern = r"/(id[0-9]+)\z"
    elif mode == "anywhere":
        pattern = r"(?s)^.*/(id[0-9]+)"
    else:
        raise ValueError(f"unknown profile mode {mode!r}")
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def page_key(url: Column) -> Column:
    """URL without its first character, cut before the first ``?``
    (``/`` gives ``''``, ``/id5?like=1`` gives ``id5``)."""
    return F.substring_index(F.substring(url, 2, 1 << 30), "?", 1)


def date_spine(spark, start, end):
    """One row per calendar day from ``start`` to ``end`` inclusive, column ``day``;
    no rows when ``start`` is after ``end``."""
    s, e = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    return (spark.range(1)
            .select(F.explode(F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day")))
                              .otherwise(F.array().cast("array<date>"))).alias("day")))


def day_range(start: Column, end: Column) -> Column:
    """Array of dates ``start..end`` inclusive; empty when ``start > end``."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))) \
        .otherwise(F.array().cast("array<date>"))


def pack_key(entity: Column, day: Column) -> Column:
    """Lookup key ``<entity>_<yyyy-mm-dd>``."""
    return F.concat(entity, F.lit("_"), F.date_format(day, "yyyy-MM-dd"))


def pack_values(values: Column) -> Column:
    """A list as its elements joined by single spaces (integers in decimal)."""
    return F.array_join(values.cast("array<string>"), " ")


def unpack_key(key: Column) -> tuple[Column, Column]:
    """Inverse of :func:`pack_key`: (entity, day)."""
    entity = F.regexp_extract(key, r"(?s)^(.*)_[0-9]{4}-[0-9]{2}-[0-9]{2}$", 1)
    day = F.try_to_date(F.regexp_extract(key, r"_([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1), "yyyy-MM-dd")
    return entity, day


def unpack_counts(value: Column) -> Column:
    """Inverse of :func:`pack_values` for integer lists."""
    return F.transform(F.split(value, " "), lambda v: (v).try_cast("bigint"))

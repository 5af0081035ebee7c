"""Number, id and date coercions that never fail a job on dirty text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bigint(c: Column | str) -> Column:
    """Whole number from text or a double; decimals truncate toward zero and
    junk, NaN or out-of-range values become NULL."""
    # Decimals past the eighteenth are cut off, as a cast would round them up.
    text = F.regexp_replace(_col(c).cast("string"), r"(\.[0-9]{18})[0-9]+", "$1")
    return text.try_cast("decimal(38,18)").try_cast("bigint")


def to_float(c: Column | str) -> Column:
    """Float from text; junk becomes NULL."""
    return _col(c).try_cast("float")


def whole_number(c: Column | str) -> Column:
    """An id cell read as a whole number, for joins between id systems.

    Only optional sign and digits qualify, so dates or decimals match nothing.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def release_year(c: Column | str) -> Column:
    """Year of a date written exactly ``yyyy-MM-dd``; NULL when the text is not
    a valid calendar date in that form."""
    text = _col(c)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.year(F.try_to_date(text, "yyyy-MM-dd")),
    )


def is_number(c: Column | str) -> Column:
    """True when a float/double cell holds a value that is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def utc_seconds_to_timestamp(c: Column | str) -> Column:
    """Timestamp from seconds since 1970-01-01 UTC."""
    return F.timestamp_seconds(_col(c))


def utc_day(c: Column | str) -> Column:
    """UTC calendar day of a seconds-since-epoch value, independent of the
    session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / 86400).cast("int"))


def utc_year(c: Column | str) -> Column:
    """UTC calendar year of a seconds-since-epoch value."""
    return F.year(utc_day(c))

"""Column expressions that type the raw text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen. None raises on bad input: a value that does not parse becomes
null and the row stays, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yy.dd.mm: two-digit year (20yy), then day, then month.
TRENDING_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"
# YYYY-MM-DDTHH:MM:SS, or a space for T, optional fraction, optional Z.
PUBLISH_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
# A finite decimal number, optionally signed, optionally with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trending_date(c: str | Column) -> Column:
    """Parses `yy.dd.mm` text (day before month, year 20yy) to a date."""
    c = _col(c)
    return F.when(c.rlike(TRENDING_DATE_PATTERN), F.try_to_date(c, "yy.dd.MM"))


def valid_trending_date(c: str | Column) -> Column:
    return parse_trending_date(c).isNotNull()


def parse_publish_time(c: str | Column) -> Column:
    """Parses an ISO publish instant to its UTC wall time as timestamp_ntz.

    The text is read as wall time, so neither the session time zone nor a
    daylight-saving change can shift the hour.
    """
    c = _col(c)
    return F.when(
        c.rlike(PUBLISH_TIME_PATTERN),
        F.regexp_replace(c, r"Z\z", "").try_cast("timestamp_ntz"),
    )


def parse_measure(c: str | Column) -> Column:
    """Decimal text to double; anything else, and infinities, give null."""
    c = _col(c)
    d = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def engagement_ratio(numerator: str | Column, views: str | Column, scale: int = 4) -> Column:
    """numerator / views rounded half-up to `scale` places; null if views is 0 or null.

    Spark rounds a double from its shortest decimal text, so 3 / 20000
    (1.5E-4) rounds to 0.0002.
    """
    return F.round(F.try_divide(_col(numerator), _col(views)), scale)


def publish_date(ts: str | Column) -> Column:
    return _col(ts).cast("date")


def publish_clock(ts: str | Column) -> Column:
    """'HH:MM:SS' on a 24-hour clock, without fraction, from the wall time."""
    ts = _col(ts)
    return F.when(
        ts.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)),
    )


def publish_hour(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def flag_set(c: str | Column) -> Column:
    """True when flag text equals 'true', ignoring case and surrounding white space."""
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.coalesce(F.lower(stripped) == F.lit("true"), F.lit(False))


_EPOCH_NTZ = "1970-01-01 00:00:00"

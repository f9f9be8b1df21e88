"""Typing raw landed text: measures, observation times and dates.

Landed readings carry every measure as text that may be blank, padded,
junk (``-``, ``x``, ``null``) or ``NaN``.  Times may be malformed, carry
seconds, name hour 24 or an impossible date.  These helpers turn such text
into typed columns with NULL for anything that is not a value, using only
built-in expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURLY_TM_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(:00)?$"
DAILY_TM_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space of any kind (``trim`` strips spaces only)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True for NULL or text that is only white space."""
    return c.isNull() | c.rlike(r"^\s*$")


def parse_number(c: Column) -> Column:
    """Text as a double; blank, unparseable and NaN give NULL.

    Spark's cast trims surrounding white space itself, so no regex runs on
    the hot path.
    """
    return F.nanvl(c.try_cast("double"), F.lit(None).cast("double"))


def is_unparseable(c: Column) -> Column:
    """True for non-blank text that does not parse as a number."""
    return c.isNotNull() & c.try_cast("double").isNull() & ~c.rlike(r"^\s*$")


def parse_hourly_tm(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` (optionally ``:00``) of a real date and hour 00-23, as TIMESTAMP_NTZ.

    One ``rlike`` checks the shape; the fields are then fixed-position substrings.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(HOURLY_TM_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)),
    )


def hourly_tm_fault(c: Column) -> Column:
    """Why an hourly ``tm`` is rejected, or NULL when it is valid."""
    return (
        F.when(is_blank(c), "blank")
        .when(~c.rlike(HOURLY_TM_PATTERN), "bad_format")
        .when(F.substring(c, 12, 2) == "24", "hour_24")
        .when(parse_hourly_tm(c).isNull(), "impossible_time")
    )


def parse_daily_tm(c: Column) -> Column:
    """``yyyy-MM-dd`` naming a real date, as DATE."""
    return F.when(c.rlike(DAILY_TM_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def daily_tm_fault(c: Column) -> Column:
    """Why a daily ``tm`` is rejected, or NULL when it is valid."""
    return (
        F.when(is_blank(c), "blank")
        .when(~c.rlike(DAILY_TM_PATTERN), "bad_format")
        .when(parse_daily_tm(c).isNull(), "impossible_date")
    )

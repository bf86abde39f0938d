"""Reusable column expressions.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_week_monday(ts: Column | str) -> Column:
    """The Monday starting the UTC week of a timestamp."""
    d = utc_date(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def hash_unit(key: Column | str, seed: int | str) -> Column:
    """A repeatable number in [0, 1) from a key and a seed.

    It is the first 8 hex digits of the MD5 of the text ``key:seed``, read as
    an unsigned integer and divided by 2**32.  It depends on the row alone, so
    a split built on it does not change with partitioning or with other rows.
    """
    text = F.concat(col_of(key).cast("string"), F.lit(f":{seed}"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint") / F.lit(float(2 ** 32))


def whole_int(text: Column | str) -> Column:
    """Text holding a whole decimal number within int range, as an int; else NULL."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def is_missing(c: Column | str, data_type: str | None = None) -> Column:
    """NULL, or NaN for floating columns: a value that is not there."""
    c = col_of(c)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def normalized_customer(c: Column | str) -> Column:
    """Customer id with outer white space removed and letters upper-cased."""
    return F.upper(F.trim(col_of(c)))

"""Strict typing of landed text.

Landing keeps every value as text; staging types it. A value that cannot be
converted must stop the load instead of silently becoming NULL, whatever the
session's ANSI setting. Each cast therefore tries the conversion and raises
a descriptive error from inside the plan when a non-NULL input fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from starloom.functions.text import _col

# Calendar dates are written year-month-day with zero padding.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _strict(raw: Column, typed: Column, what: str) -> Column:
    failed = raw.isNotNull() & typed.isNull()
    message = F.concat(F.lit(f"cannot convert to {what}: '"), raw, F.lit("'"))
    return F.when(failed, F.raise_error(message)).otherwise(typed)


def try_number(c: Column | str, data_type: DataType | str) -> Column:
    """Text to a number, or NULL when it does not convert (no error)."""
    return _col(c).try_cast(data_type)


def to_int(c: Column | str) -> Column:
    """Strict text to 32-bit integer; bad text fails the job."""
    raw = _col(c)
    return _strict(raw, try_number(raw, "int"), "int")


def to_long(c: Column | str) -> Column:
    """Strict text to 64-bit integer; bad text fails the job."""
    raw = _col(c)
    return _strict(raw, try_number(raw, "bigint"), "bigint")


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Strict text to decimal, rounded half away from zero; overflow fails the job."""
    raw = _col(c)
    t = DecimalType(precision, scale)
    return _strict(raw, try_number(raw, t), t.simpleString())


def try_iso_date(c: Column | str) -> Column:
    """A zero-padded yyyy-MM-dd calendar date, or NULL when the text is not one."""
    raw = _col(c)
    return F.when(raw.rlike(ISO_DATE_PATTERN), raw.try_cast("date"))


def to_iso_date(c: Column | str) -> Column:
    """Strict yyyy-MM-dd text to date; any other form fails the job."""
    raw = _col(c)
    return _strict(raw, try_iso_date(raw), "date (yyyy-MM-dd)")


def to_text(c: Column | str) -> Column:
    """A typed value back to text: '70.00' for decimals, 'true'/'false', plain digits."""
    return _col(c).cast("string")


def batch_time(batch_ts: dt.datetime | str) -> Column:
    """One load time, as a zone-less timestamp, for every row a load writes."""
    ts = as_load_time(batch_ts)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def as_load_time(batch_ts: dt.datetime | str) -> dt.datetime:
    """Normalise a load time to a zone-less datetime (aware values go to UTC)."""
    if isinstance(batch_ts, str):
        batch_ts = dt.datetime.fromisoformat(batch_ts)
    if batch_ts.tzinfo is not None:
        batch_ts = batch_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return batch_ts

"""Event time rules: raw timestamp text to epoch ms, and UTC+8 calendar keys.

All arithmetic is on epoch milliseconds with a fixed +08:00 offset, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
SLOT_MS = 300_000
SLOTS_PER_DAY = 288


def floor_div(col: Column, n: int) -> Column:
    """Exact floor division of a bigint by a positive constant."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def normalize_ts(ts_text: Column, as_of_ms: Column) -> Column:
    """``struct(ts_ms, status)`` from raw timestamp text.

    Ten digits are seconds, thirteen are milliseconds.  Null text, text of
    length 10 or 13 that is not all digits, and times after ``as_of_ms`` give
    ``as_of_ms`` (status ``defaulted``); any other length gives 0 (``zero``).
    """
    n = F.length(ts_text)
    digits = ts_text.rlike("^[0-9]+$")
    parsed = (
        F.when(n == 10, ts_text.cast("long") * 1000)
        .when(n == 13, ts_text.cast("long"))
    )
    timed = (n == 10) | (n == 13)
    ok = ts_text.isNotNull() & timed & digits & (parsed <= as_of_ms)
    ts_ms = (
        F.when(ok, parsed)
        .when(ts_text.isNull() | timed, as_of_ms)
        .otherwise(F.lit(0).cast("long"))
    )
    status = (
        F.when(ok, F.lit("ok"))
        .when(ts_text.isNull() | timed, F.lit("defaulted"))
        .otherwise(F.lit("zero"))
    )
    return F.struct(ts_ms.cast("long").alias("ts_ms"), status.alias("status"))


def local_day_number(ts_ms: Column) -> Column:
    return floor_div(ts_ms + F.lit(OFFSET_MS), DAY_MS)


def local_date(ts_ms: Column) -> Column:
    """UTC+8 calendar date of epoch milliseconds."""
    return F.date_from_unix_date(local_day_number(ts_ms).cast("int"))


def local_seconds_of_day(ts_ms: Column) -> Column:
    return (F.pmod(ts_ms + F.lit(OFFSET_MS), F.lit(DAY_MS)) / 1000).cast("long")


def date_number(d: Column) -> Column:
    """A date as the number yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def local_datetime_number(ts_ms: Column) -> Column:
    """Epoch ms as the number yyyyMMddHHmmss at UTC+8."""
    secs = local_seconds_of_day(ts_ms)
    hh = floor_div(secs, 3600)
    mm = floor_div(F.pmod(secs, F.lit(3600)), 60)
    ss = F.pmod(secs, F.lit(60))
    return date_number(local_date(ts_ms)) * 1_000_000 + hh * 10000 + mm * 100 + ss


def slot_of(ts_ms: Column) -> Column:
    """Five-minute slot (0..287) of the UTC+8 day."""
    return floor_div(local_seconds_of_day(ts_ms), 300).cast("int")


def midnight_number(d: Column) -> Column:
    """00:00:00 of a date as yyyyMMddHHmmss."""
    return date_number(d) * 1_000_000


def slot_index(batch_date: Column, slot: Column) -> Column:
    """Days since 1970 x 288 + slot: a running slot number."""
    return F.unix_date(batch_date).cast("long") * SLOTS_PER_DAY + slot.cast("long")


def slot_end_ms(batch_date: Column, slot: Column) -> Column:
    """Epoch ms of the end of a slot of a UTC+8 batch date."""
    return (
        F.unix_date(batch_date).cast("long") * DAY_MS
        - OFFSET_MS
        + (slot.cast("long") + 1) * SLOT_MS
    )


def day_start_ms(d: Column) -> Column:
    """Epoch ms of 00:00 UTC+8 of a date."""
    return F.unix_date(d).cast("long") * DAY_MS - OFFSET_MS


def datetime_number_to_date(n: Column) -> Column:
    """The date part of a yyyyMMddHHmmss number (null if not a valid date)."""
    return F.try_to_date(F.lpad(floor_div(n, 1_000_000).cast("string"), 8, "0"), "yyyyMMdd")

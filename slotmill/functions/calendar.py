"""Calendar periods against an anchor date: Sunday-to-Saturday weeks, months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions.time import (
    SLOT_MS, local_date, local_datetime_number, slot_of,
)


def week_start(d: Column) -> Column:
    """The Sunday on or before a date (``date_trunc('week')`` starts on Monday)."""
    return F.date_sub(d, (F.dayofweek(d) - 1).cast("int"))


def add_calendar_periods(df: DataFrame, date_col: str, anchor: date | str) -> DataFrame:
    d = F.col(date_col)
    a = F.lit(str(anchor)).cast("date")
    return df.select(
        d.alias(date_col),
        week_start(d).alias("week_start"),
        F.date_format(d, "yyyy-MM").alias("month"),
        F.dayofweek(d).alias("dow"),
        F.datediff(d, a).alias("day_dist"),
        (week_start(d) == week_start(a)).alias("same_week"),
        (F.date_format(d, "yyyy-MM") == F.date_format(a, "yyyy-MM")).alias("same_month"),
    )


def add_time_keys(df: DataFrame, ts_col: str = "ts_ms") -> DataFrame:
    """Local date, yyyyMMddHHmmss, slot, and the previous closed slot and its date."""
    ts = F.col(ts_col)
    prev = ts - F.lit(SLOT_MS)
    return df.withColumns({
        "local_date": local_date(ts),
        "local_dt": local_datetime_number(ts),
        "slot": slot_of(ts),
        "prev_date": local_date(prev),
        "prev_slot": slot_of(prev),
    })

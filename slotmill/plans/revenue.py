"""Daily revenue and paying users per payment channel, from raw site lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions import json as js
from slotmill.functions.money import cents
from slotmill.functions.text import sanitize_level
from slotmill.functions.time import local_date, normalize_ts
from slotmill.operators import site as site_ops
from slotmill.operators.enrich import attach_rates


def daily_revenue_by_channel(raw: DataFrame, fx: DataFrame) -> DataFrame:
    """``(event_date, channel, gross_cents, payments, payers)``.

    A payment counts when its payload is an object with non-null ``gross`` and
    ``gcurrency``.  The channel keeps letters, digits and underscore (``NA``
    when absent or empty).  The date is the UTC+8 date of the line's
    timestamp, with the file's arrival as the clock.
    """
    site = site_ops.site_fields(raw).where(F.col("name") == site_ops.PAY_COMPLETE)
    m = js.json_object(F.col("payload"))
    gross = js.get(m, "gross")
    cur = js.get(m, "gcurrency")
    valid = m.isNotNull() & gross.isNotNull() & ~F.is_variant_null(gross) & cur.isNotNull() & ~F.is_variant_null(cur)
    chan = sanitize_level(js.text_of(js.get(m, "channel")))
    pays = site.select(
        "uid",
        valid.alias("_valid"),
        js.text_of(gross).alias("_gross"),
        js.text_of(cur).alias("_currency"),
        F.when(F.coalesce(chan, F.lit("")) == "", F.lit(site_ops.NO_CHANNEL)).otherwise(chan).alias("channel"),
        normalize_ts(F.col("ts"), F.unix_millis("arrived_at"))["ts_ms"].alias("_ts"),
    ).where("_valid")
    pays = attach_rates(pays, fx, F.col("_currency"))
    return pays.groupBy(local_date(F.col("_ts")).alias("event_date"), "channel").agg(
        F.sum(cents(F.col("_gross"), F.col("_rate"))).cast("long").alias("gross_cents"),
        F.count("*").alias("payments"),
        F.count_distinct("uid").alias("payers"),
    )

"""The run log: which slots were loaded, which days are closed, ingest audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions.time import SLOTS_PER_DAY

FINISH = "finish"
LAST_SLOT = SLOTS_PER_DAY - 1


def missing_slots(run_log: DataFrame, batch_date: date | str, first: int = 0, last: int = LAST_SLOT) -> DataFrame:
    """Slots of the date in ``first..last`` without a ``finish`` record
    (``fixfinish`` does not count)."""
    d = F.lit(str(batch_date)).cast("date")
    expected = run_log.sparkSession.range(first, last + 1).select(d.alias("batch_date"),
                                                                  F.col("id").cast("int").alias("slot"))
    done = run_log.where((F.col("batch_date") == d) & (F.col("status") == FINISH)).select("batch_date", "slot")
    return expected.join(done, ["batch_date", "slot"], "left_anti")


def closed_days(run_log: DataFrame) -> DataFrame:
    """Per date: closed once slot 287 finished for all projects, and the
    number of slots without a ``finish`` record."""
    finished = F.col("status") == FINISH
    return run_log.groupBy("batch_date").agg(
        F.bool_or(finished & (F.col("slot") == LAST_SLOT) & F.col("all_projects")).alias("closed"),
        (F.lit(SLOTS_PER_DAY) - F.count_distinct(
            F.when(finished & F.col("slot").between(0, LAST_SLOT), F.col("slot")))).cast("long").alias("gaps"),
    )


def audit_ingest(lines: DataFrame, events: DataFrame, rejects: DataFrame,
                 admission: DataFrame | None = None) -> DataFrame:
    """Per app and slot, with the app's project: raw lines, parsed events, accepted events (admitted
    by the catalog when an admission is given), coin events and rejected lines."""
    keys = ["appid", "batch_date", "slot"]
    line_counts = lines.groupBy(*keys).agg(F.count("*").alias("lines"), F.max("project").alias("project"))
    ev = events
    accepted = F.lit(True)
    if admission is not None:
        ok = admission.where(F.col("status").isin("known", "new")).select("project", "event", F.lit(True).alias("_ok"))
        ev = ev.join(ok, ["project", "event"], "left")
        accepted = F.col("_ok").isNotNull()
    from slotmill.operators.ledger import coin_kind
    ev_counts = ev.groupBy(*keys).agg(
        F.count("*").alias("events"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(coin_kind(F.col("event")).isNotNull()).alias("coin_events"),
    )
    err = rejects.groupBy(*keys).agg(F.count("*").alias("errors"))
    out = line_counts.join(ev_counts, keys, "left").join(err, keys, "left")
    return out.select(*keys, "project", "lines", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                        for c in ("events", "accepted", "coin_events", "errors")])


def run_records(slots: DataFrame, source: str, run_type: str, elapsed_ms: Column, is_replay: bool, all_projects: bool) -> DataFrame:
    """A run-log record for each slot of a finished run; one of a partial run type only counts as a fix."""
    status = FINISH if run_type == "Normal" else "fixfinish"
    return slots.select(F.lit(source).alias("source"), "batch_date", "slot", F.lit(run_type).alias("run_type"),
                        F.lit(status).alias("status"), elapsed_ms.alias("elapsed_ms"), F.lit(is_replay).alias("is_replay"),
                        F.lit(all_projects).alias("all_projects"), F.current_timestamp().alias("logged_at"))

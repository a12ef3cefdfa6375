"""Jobs over the stored event facts, with their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill import tables as T
from slotmill.functions.calendar import add_calendar_periods, add_time_keys
from slotmill.functions.hashing import sampling_uid, shard_of
from slotmill.operators import facts as ops


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.load(spark, tables_dir, T.EVENT_FACTS)


def match_events_job(spark: SparkSession, tables_dir: str, pattern: str = "audit.*.coin.*",
                     start: str = "2024-01-02", end: str = "2024-01-09") -> DataFrame:
    m = ops.match_events(_facts(spark, tables_dir), pattern, start, end)
    return m.select("project", "event_date", "event", "seq_uid", "ts_ms", "value")


def restrict_to_cohort_job(spark: SparkSession, tables_dir: str, cohort_prop: str | None = "pay_amount",
                           uid_range: tuple[int, int] | None = None) -> DataFrame:
    cohort = None
    if cohort_prop is not None:
        pv = T.load(spark, tables_dir, T.PROFILE_VALUES)
        cohort = pv.where(F.col("prop") == cohort_prop).select("project", "seq_uid")
    out = ops.restrict_to_cohort(_facts(spark, tables_dir), cohort, uid_range)
    return out.select("project", "event_date", "event", "seq_uid", "value")


def count_events_job(spark: SparkSession, tables_dir: str, pattern: str = "visit.*",
                     start: str = "2024-01-01", end: str = "2024-01-14") -> DataFrame:
    return ops.count_events(ops.match_events(_facts(spark, tables_dir), pattern, start, end))


def sum_event_values_job(spark: SparkSession, tables_dir: str, pattern: str = "pay.gross.*",
                         start: str = "2024-01-01", end: str = "2024-01-14") -> DataFrame:
    facts = _facts(spark, tables_dir)
    return ops.sum_event_values(ops.match_events(facts, pattern, start, end), facts, start, end)


def distinct_event_users_job(spark: SparkSession, tables_dir: str, pattern: str = "milestone.*",
                             start: str = "2024-01-01", end: str = "2024-01-14",
                             uid_range: tuple[int, int] | None = None) -> DataFrame:
    return ops.distinct_event_users(ops.match_events(_facts(spark, tables_dir), pattern, start, end), uid_range)


def event_query_report_job(spark: SparkSession, tables_dir: str, pattern: str = "pay.gross.*",
                           start: str = "2024-01-03", end: str = "2024-01-10") -> DataFrame:
    return ops.event_query_report(ops.match_events(_facts(spark, tables_dir), pattern, start, end))


def build_event_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ops.build_event_facts(_facts(spark, tables_dir).drop("event_date"))
    return out.select("project", "event_date", "event", "sampling_uid", "seq_uid", "ts_ms", "value")


def late_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_events(_facts(spark, tables_dir)).select(
        "project", "event_date", "batch_date", "slot", "event", "seq_uid", "ts_ms", "days_late")


def late_share_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_share_by_day(_facts(spark, tables_dir))


def version_event_cells_job(spark: SparkSession, tables_dir: str, max_versions: int = ops.MAX_VERSIONS) -> DataFrame:
    return ops.version_event_cells(_facts(spark, tables_dir), max_versions).select(
        "project", "event_date", "event", "seq_uid", "ts_ms", "value")


def scan_event_range_job(spark: SparkSession, tables_dir: str,
                         start_key: tuple = ("orchard", "2024-01-05", "pay.", 0),
                         stop_key: tuple = ("orchard", "2024-01-06", "", 0), n: int = 101) -> DataFrame:
    return ops.scan_event_range(_facts(spark, tables_dir), start_key, stop_key, n)


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_active_users(_facts(spark, tables_dir))


def payer_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.payer_conversion(_facts(spark, tables_dir))


def add_time_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = add_time_keys(_facts(spark, tables_dir).select("ts_ms"))
    return out.select("ts_ms", "local_date", "local_dt", "slot", "prev_date", "prev_slot")


def add_calendar_periods_job(spark: SparkSession, tables_dir: str, anchor: str = "2024-01-10") -> DataFrame:
    dates = _facts(spark, tables_dir).select("event_date").distinct()
    return add_calendar_periods(dates, "event_date", anchor)


def add_sampling_keys_job(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    ids = T.load(spark, tables_dir, T.USER_IDS)
    return ids.select("seq_uid", sampling_uid(F.col("seq_uid")).alias("sampling_uid"),
                      shard_of(F.col("seq_uid"), shards).alias("shard"))

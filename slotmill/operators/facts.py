"""Stored event facts: building, late copies, versions, range scans and the
count / sum / distinct-user queries over name patterns and date ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotmill.functions.hashing import sampling_uid
from slotmill.functions.time import local_date

FACT_KEY = ["project", "event_date", "event", "seq_uid"]
BARE_UPDATE = "update."
MAX_VERSIONS = 2000


def _lit_date(d: date | str) -> Column:
    return F.lit(str(d)).cast("date")


def _java_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E" if text else ""


def name_matches(event: Column, pattern: str) -> Column:
    """Event name test for a glob pattern.

    A pattern whose only ``*`` is a final ``.*`` is a prefix test; otherwise it
    is a full, case-sensitive match in which ``*`` spans any text (dots
    included) and every other character is literal.
    """
    if pattern.endswith(".*") and pattern.count("*") == 1:
        return event.startswith(pattern[:-1])
    if "*" not in pattern:
        return event == F.lit(pattern)
    regex = "^" + ".*".join(_java_quote(p) for p in pattern.split("*")) + "$"
    return event.rlike(regex)


def match_events(facts: DataFrame, pattern: str, start: date | str, end: date | str) -> DataFrame:
    """Facts with ``start <= event_date <= end`` (pushed to the scan) whose name
    matches the pattern; duplicates kept."""
    return facts.where(F.col("event_date").between(_lit_date(start), _lit_date(end))).where(
        name_matches(F.col("event"), pattern))


def restrict_to_cohort(facts: DataFrame, cohort: DataFrame | None = None,
                       uid_range: tuple[int, int] | None = None) -> DataFrame:
    """Keep facts of a cohort ``(project, seq_uid)`` or an inclusive id range;
    with neither, everyone."""
    out = facts
    if cohort is not None:
        out = out.join(cohort.select("project", "seq_uid").distinct(), ["project", "seq_uid"], "left_semi")
    if uid_range is not None:
        out = out.where(F.col("seq_uid").between(uid_range[0], uid_range[1]))
    return out


def count_events(matched: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = by or ["project", "event_date", "event"]
    return matched.groupBy(*keys).agg(F.count("*").alias("events"))


def sum_event_values(matched: DataFrame, projects: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Sum of values per project and day over the whole date range, 0 when none.

    The grid comes from the distinct projects, each exploded over the dates of
    the range (a bounded, per-row explode rather than a cross join).
    """
    grid = projects.select("project").distinct().select(
        "project", F.explode(F.sequence(_lit_date(start), _lit_date(end))).alias("event_date"))
    sums = matched.groupBy("project", "event_date").agg(F.sum("value").cast("long").alias("total"))
    out = grid.join(sums, ["project", "event_date"], "left")
    return out.select("project", "event_date", F.coalesce("total", F.lit(0).cast("long")).alias("total"))


def distinct_event_users(matched: DataFrame, uid_range: tuple[int, int] | None = None) -> DataFrame:
    out = matched
    if uid_range is not None:
        out = out.where(F.col("seq_uid").between(uid_range[0], uid_range[1]))
    return out.select("project", "seq_uid").distinct()


def event_query_report(matched: DataFrame) -> DataFrame:
    """Count, value sum and distinct users per project and day."""
    return matched.groupBy("project", "event_date").agg(
        F.count("*").alias("events"),
        F.sum("value").cast("long").alias("total"),
        F.count_distinct("seq_uid").alias("users"),
    )


def build_event_facts(events: DataFrame) -> DataFrame:
    """Events to facts: drop empty names and the bare ``update.``; key by
    UTC+8 date, name and sampling id."""
    kept = events.where((F.col("event") != "") & (F.col("event") != BARE_UPDATE))
    cols = kept.columns
    out = kept.withColumn("event_date", local_date(F.col("ts_ms")))
    if "sampling_uid" not in cols:
        out = out.withColumn("sampling_uid", sampling_uid(F.col("seq_uid")))
    return out


def late_events(facts: DataFrame) -> DataFrame:
    """Facts dated before their batch date, with the days of delay.  They are a
    copy: the main facts keep them too."""
    late = facts.where(F.col("event_date") < F.col("batch_date"))
    return late.withColumn("days_late", F.datediff("batch_date", "event_date"))


def late_share_by_day(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("project", "batch_date").agg(
        F.count("*").alias("facts"),
        F.count_if(F.col("event_date") < F.col("batch_date")).alias("late"),
    )
    return out.withColumn("share", F.col("late").cast("double") / F.col("facts").cast("double"))


def version_event_cells(facts: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """One value per (key, ts_ms), the last written by (batch_date, slot) with
    ties to the larger value; then the newest ``max_versions`` timestamps per key.

    The facts are hash-partitioned once on the four-column key: both the
    per-cell aggregation and the top-k window reuse that partitioning.
    """
    parted = facts.repartition(*FACT_KEY)
    cells = parted.groupBy(*FACT_KEY, "ts_ms").agg(
        F.max_by("value", F.struct("batch_date", "slot", "value")).alias("value"))
    rank = F.row_number().over(Window.partitionBy(*FACT_KEY).orderBy(F.col("ts_ms").desc()))
    return cells.withColumn("_rank", rank).where(F.col("_rank") <= max_versions).drop("_rank")


def _key_struct(project, event_date, event, seq_uid) -> Column:
    return F.struct(F.lit(project).alias("p"), _lit_date(event_date).alias("d"), F.lit(event).alias("e"),
                    F.lit(seq_uid).cast("long").alias("u"))


def scan_event_range(facts: DataFrame, start_key: tuple, stop_key: tuple, n: int) -> DataFrame:
    """The first ``n`` keys in ``[start_key, stop_key)``, each with all its
    versions ``(ts_ms, value)`` by time descending, then value."""
    key = F.struct(F.col("project").alias("p"), F.col("event_date").alias("d"), F.col("event").alias("e"),
                   F.col("seq_uid").alias("u"))
    coarse = facts.where(F.col("project").between(start_key[0], stop_key[0]))
    if start_key[0] == stop_key[0]:  # dates only bound the range within one project
        coarse = coarse.where(F.col("event_date").between(_lit_date(start_key[1]), _lit_date(stop_key[1])))
    in_range = coarse.where((key >= _key_struct(*start_key)) & (key < _key_struct(*stop_key)))
    first_keys = in_range.select(*FACT_KEY).distinct().orderBy(*FACT_KEY).limit(n)
    rows = in_range.join(first_keys, FACT_KEY, "left_semi")
    versions = F.array_sort(
        F.collect_list(F.struct("ts_ms", "value")),
        lambda a, b: F.when(a["ts_ms"] > b["ts_ms"], -1).when(a["ts_ms"] < b["ts_ms"], 1)
        .when(a["value"] < b["value"], -1).when(a["value"] > b["value"], 1).otherwise(0),
    )
    return rows.groupBy(*FACT_KEY).agg(versions.alias("versions"))


def daily_active_users(facts: DataFrame) -> DataFrame:
    visits = facts.where(F.col("event").startswith("visit."))
    return visits.groupBy("project", "event_date").agg(
        F.count_distinct("seq_uid").alias("users"), F.count("*").alias("visits"))


def payer_conversion(facts: DataFrame) -> DataFrame:
    """Share of each day's active (visiting) users who also paid that day.

    Users are first reduced to one row per (project, day, user) with partial
    aggregation, so a heavily active user costs one row per day.
    """
    rel = facts.where(F.col("event").startswith("visit.") | F.col("event").startswith("pay.gross."))
    per_user = rel.groupBy("project", "event_date", "seq_uid").agg(
        F.bool_or(F.col("event").startswith("visit.")).alias("_active"),
        F.bool_or(F.col("event").startswith("pay.gross.")).alias("_paid"),
    )
    out = per_user.groupBy("project", "event_date").agg(
        F.count_if("_active").alias("active"),
        F.count_if(F.col("_active") & F.col("_paid")).alias("payers"),
    ).where(F.col("active") > 0)
    return out.withColumn("rate", F.col("payers").cast("double") / F.col("active").cast("double"))

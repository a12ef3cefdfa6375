"""Writers for facts, user deltas, routed text, property tables and JSON-lines
transfers.  Each returns the written data read back, so callers can verify
the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.functions.json import quoted

FACT_COLUMNS = ["project", "event_date", "seq_uid", "event", "value", "ts_ms"]


def write_event_facts(facts: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write facts partitioned by ``project`` and ``event_date``; duplicates kept.

    ``fmt='text'`` writes ``project, seq_uid, event, value, ts_ms`` as
    tab-separated lines in the same folders.  Rows are sorted within each
    file by name and user so that readers can skip by statistics.  Rows are
    rebalanced by folder: adaptive execution splits a hot project-day into
    several files rather than one writer task.
    """
    out = facts.select(*FACT_COLUMNS).hint("rebalance", "project", "event_date").sortWithinPartitions(
        "project", "event_date", "event", "seq_uid")
    spark = facts.sparkSession
    if fmt == "parquet":
        out.write.mode("overwrite").partitionBy("project", "event_date").parquet(path)
        return spark.read.parquet(path).select(*FACT_COLUMNS)
    if fmt == "text":
        line = F.concat_ws("\t", "project", F.col("seq_uid").cast("string"), "event",
                           F.col("value").cast("string"), F.col("ts_ms").cast("string"))
        out.select("project", "event_date", line.alias("value")).write.mode("overwrite").partitionBy(
            "project", "event_date").text(path)
        back = spark.read.text(path)
        f = F.split("value", "\t", -1)
        return back.select(f[0].alias("project"), F.col("event_date").cast("date"),
                           f[1].cast("long").alias("seq_uid"), f[2].alias("event"), f[3].cast("long").alias("value"),
                           f[4].cast("long").alias("ts_ms"))
    raise ValueError(f"unknown format {fmt!r}")


def user_delta_json(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """One row per user with ``props_json``: a JSON object with sorted keys,
    numbers for ``val_long`` and strings for ``val_str``.  Users with no
    non-null value are omitted."""
    vals = deltas.where(F.col("val_long").isNotNull() | F.col("val_str").isNotNull())
    text = F.when(F.col("val_long").isNotNull(), F.col("val_long").cast("string")).otherwise(quoted(F.col("val_str")))
    per_user = vals.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("prop", text.alias("json")))).alias("_kv"))
    body = F.array_join(F.transform("_kv", lambda e: F.concat(quoted(e["prop"]), F.lit(":"), e["json"])), ",")
    return per_user.select(*keys, F.concat(F.lit("{"), body, F.lit("}")).alias("props_json"))


def write_user_deltas(deltas: DataFrame, path: str, fmt: str = "parquet",
                      keys: list[str] | None = None) -> DataFrame:
    """Write one record per user and batch: keys, ``props_json``, ``first_ts_ms``.

    A user's properties are bounded by the declared properties, so the
    per-user list stays small.
    """
    k = keys or ["project", "seq_uid"]
    first = deltas.groupBy(*k).agg(F.min("first_ts_ms").alias("first_ts_ms")) if "first_ts_ms" in deltas.columns \
        else deltas.select(*k).distinct().withColumn("first_ts_ms", F.lit(None).cast("long"))
    out = user_delta_json(deltas, k).join(first, k, "left")
    spark = deltas.sparkSession
    if fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    if fmt == "text":
        line = F.concat_ws("\t", *[F.col(c).cast("string") for c in k], "props_json",
                           F.coalesce(F.col("first_ts_ms").cast("string"), F.lit("")))
        out.select(line.alias("value")).write.mode("overwrite").text(path)
        f = F.split(spark.read.text(path)["value"], "\t", -1)
        n = len(k)
        cols = [f[i].alias(c) for i, c in enumerate(k)]
        return spark.read.text(path).select(*cols, f[n].alias("props_json"),
                                            F.nullif(f[n + 1], F.lit("")).cast("long").alias("first_ts_ms"))
    raise ValueError(f"unknown format {fmt!r}")


def write_routed(df: DataFrame, route: str, path: str, codec: str = "gzip", value: str = "line") -> DataFrame:
    """Write each row's ``value`` column as text under a folder named by the
    ``route`` column, compressed with ``codec`` (gzip by default).

    Rows are rebalanced by route: a small route is written by one task (one
    file), while adaptive execution splits a hot route into several
    advisory-sized files instead of sending it all to one writer.
    """
    out = df.select(F.col(route).alias("route"), F.col(value).alias("value")).hint("rebalance", "route")
    out.write.mode("overwrite").option("compression", codec).partitionBy("route").text(path)
    back = df.sparkSession.read.text(path)
    return back.select(F.col("route").cast("string"), F.col("value").alias(value))


COLD_PROP = "_cold"
UNPUBLISHED_PROPS = ["ref"]


def property_table_rows(profiles: DataFrame) -> DataFrame:
    """Rows of the per-property tables and the cold table.

    Hot rows become ``(project, prop, seq_uid, val)`` (``ref`` is left out);
    each cold user becomes one row with prop ``_cold`` whose value holds its
    non-null properties as ``name=value`` lines in name order.
    """
    p = profiles.dropDuplicates(["project", "seq_uid", "prop"])
    val = F.when(F.col("val_long").isNotNull(), F.col("val_long").cast("string")).otherwise(F.col("val_str"))
    p = p.withColumn("val", val).where(F.col("val").isNotNull())
    hot = p.where((F.col("tier") == "hot") & ~F.col("prop").isin(*UNPUBLISHED_PROPS)).select(
        "project", "prop", "seq_uid", "val")
    cold = p.where(F.col("tier") == "cold").groupBy("project", "seq_uid").agg(
        F.array_sort(F.collect_list(F.struct("prop", "val"))).alias("_kv"))
    blob = F.array_join(F.transform("_kv", lambda e: F.concat(e["prop"], F.lit("="), e["val"])), "\n")
    cold = cold.select("project", F.lit(COLD_PROP).alias("prop"), "seq_uid", blob.alias("val"))
    return hot.unionByName(cold)


def publish_property_tables(profiles: DataFrame, target: str) -> DataFrame:
    """Replace the contents of each published (project, prop) partition.

    Uses dynamic partition overwrite, so partitions absent from this rebuild
    are left alone while every rebuilt one loses its earlier contents.  A
    property table holds one row per user, so rows are rebalanced by
    partition and adaptive execution splits a large table over writers.
    """
    spark = profiles.sparkSession
    rows = property_table_rows(profiles).hint("rebalance", "project", "prop")
    prior = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("project", "prop").parquet(target)
    finally:
        if prior is None:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        else:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", prior)
    return spark.read.parquet(target).select("project", "prop", "seq_uid", "val")


JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_day_jsonl(df: DataFrame, date_col: str, day: str, path: str, drop: list[str] | None = None) -> None:
    """Write one date of a table as JSON lines, without storage-only columns."""
    out = df.where(F.col(date_col) == F.lit(day).cast("date"))
    if drop:
        out = out.drop(*[c for c in drop if c in out.columns])
    out.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP).json(path)


def import_jsonl(spark: SparkSession, path: str, schema: str, target: str) -> DataFrame:
    """Append JSON lines to a Parquet target and return the target."""
    rows = spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP).json(path)
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)

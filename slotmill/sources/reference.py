"""Small lookup inputs: tenant registry, IP ranges and opening coin balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AMOUNT_TEXT = r"^[+-]?[0-9]+$"


def load_registry(registry: DataFrame, extra_ignored: list[str] | None = None) -> DataFrame:
    """Flatten the registry into ``(project, app_id, throttled, ref_exempt)``.

    App ids are lower-cased and repeated ids appear once; projects on the
    ignore list (the ``ignored`` flag or ``extra_ignored``) are removed.
    """
    keep = ~F.col("ignored")
    if extra_ignored:
        keep = keep & ~F.col("project").isin(list(extra_ignored))
    return (
        registry.where(keep)
        .select("project", F.explode("app_ids").alias("app_id"), "throttled", "ref_exempt")
        .where(F.col("app_id").isNotNull())
        .select("project", F.lower("app_id").alias("app_id"), "throttled", "ref_exempt")
        .dropDuplicates(["project", "app_id"])
    )


def registered_projects(registry: DataFrame, extra_ignored: list[str] | None = None) -> DataFrame:
    keep = ~F.col("ignored")
    if extra_ignored:
        keep = keep & ~F.col("project").isin(list(extra_ignored))
    return registry.where(keep).select("project", "throttled", "ref_exempt").dropDuplicates(["project"])


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """Registry documents ``{project: {app_ids: [...]}}`` (one per line) as rows."""
    raw = spark.read.text(path)
    parsed = raw.select(F.from_json("value", "map<string,struct<app_ids:array<string>>>").alias("m"))
    return parsed.select(F.explode("m").alias("project", "doc")).select(
        "project",
        F.col("doc.app_ids").alias("app_ids"),
        F.lit(False).alias("ignored"),
        F.lit(False).alias("throttled"),
        F.lit(False).alias("ref_exempt"),
    )


def load_ip_ranges(ranges: DataFrame) -> DataFrame:
    """IP ranges as ``(ip_from, ip_to, country)`` sorted by start; no row dropped."""
    return ranges.select(
        F.col("ip_from").cast("long"), F.col("ip_to").cast("long"), F.col("country").cast("string")
    ).orderBy("ip_from")


def read_ip_ranges_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quoted CSV whose columns 3, 4 and 5 are range start, end and country."""
    schema = "c1 string, c2 string, ip_from long, ip_to long, country string"
    return load_ip_ranges(spark.read.csv(path, schema=schema, quote='"'))


def load_opening_balances(lines: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Opening coin balances per user from ``uid<TAB>amount`` lines.

    A line must split on tabs into exactly two fields with an integer second
    field; its uid must be known for the project.  The first kept line of a
    user in table order wins.
    """
    fields = F.split(F.col("line"), "\t", -1)
    parsed = (
        lines.withColumn("_order", F.monotonically_increasing_id())
        .select("project", "_order", fields.alias("f"))
        .where((F.size("f") == 2) & F.get(F.col("f"), 1).rlike(AMOUNT_TEXT))
        .select("project", "_order", F.get(F.col("f"), 0).alias("uid"), F.get(F.col("f"), 1).try_cast("long").alias("opening"))
        .where(F.col("opening").isNotNull())
    )
    keyed = parsed.join(user_ids.select("project", "uid", "seq_uid"), ["project", "uid"])
    return keyed.groupBy("project", "seq_uid").agg(
        F.min_by("opening", "_order").alias("opening")
    )

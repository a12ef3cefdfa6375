"""Jobs that write a table and return it read back.

Outputs go to a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill import sinks
from slotmill import tables as T
from slotmill.session import scratch_path

RUN_LOG_SCHEMA = ("source string, batch_date date, slot int, run_type string, status string, elapsed_ms bigint, "
                  "is_replay boolean, all_projects boolean, logged_at timestamp")


def write_event_facts_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    facts = T.load(spark, tables_dir, T.EVENT_FACTS)
    return sinks.write_event_facts(facts, scratch_path(spark, "event-facts"), fmt)


def write_routed_job(spark: SparkSession, tables_dir: str, codec: str = "gzip") -> DataFrame:
    raw = T.load(spark, tables_dir, T.RAW_LINES)
    routed = raw.withColumn("route", F.concat(F.col("appid"), F.lit("/"), F.date_format("batch_date", "yyyyMMdd")))
    return sinks.write_routed(routed, "route", scratch_path(spark, "routed"), codec)


def publish_property_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = T.load(spark, tables_dir, T.PROFILE_VALUES)
    return sinks.publish_property_tables(profiles, scratch_path(spark, "property-tables"))


def transfer_day_jsonl_job(spark: SparkSession, tables_dir: str, day: str = "2024-01-03") -> DataFrame:
    run_log = T.load(spark, tables_dir, T.RUN_LOG)
    exported = scratch_path(spark, "run-log-jsonl")
    sinks.export_day_jsonl(run_log, "batch_date", day, exported, drop=["_id"])
    target = scratch_path(spark, "run-log-import")
    spark.createDataFrame([], RUN_LOG_SCHEMA).write.mode("overwrite").parquet(target)
    return sinks.import_jsonl(spark, exported, RUN_LOG_SCHEMA, target)

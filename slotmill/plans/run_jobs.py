"""Jobs over the run log and ingest audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmill import tables as T
from slotmill.operators import runs as ops


def missing_slots_job(spark: SparkSession, tables_dir: str, batch_date: str = "2024-01-14", first: int = 0,
                      last: int = ops.LAST_SLOT) -> DataFrame:
    return ops.missing_slots(T.load(spark, tables_dir, T.RUN_LOG), batch_date, first, last)


def closed_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.closed_days(T.load(spark, tables_dir, T.RUN_LOG))

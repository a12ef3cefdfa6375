"""Loading the stored and raw tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmill import session as _session

RAW_LINES = "log_lines"
EVENT_FACTS = "event_facts"
USER_IDS = "user_ids"
PROFILE_VALUES = "profile_values"
USER_SNAPSHOTS = "user_snapshots"
OPENING_BALANCES = "opening_balances"
APP_REGISTRY = "app_registry"
PROPERTY_DEFS = "property_defs"
FX_RATES = "fx_rates"
IP_RANGES = "ip_ranges"
EVENT_CATALOG = "event_catalog"
RUN_LOG = "run_log"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; configures the session first."""
    _session.configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

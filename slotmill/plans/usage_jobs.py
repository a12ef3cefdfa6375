"""Reports on what users do, from stored profiles and event facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmill import tables as T
from slotmill.operators import usage as ops
from slotmill.session import scratch_path
from slotmill.sinks.warehouse import Warehouse


def _profiles_and_facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.load(spark, tables_dir, T.PROFILE_VALUES), T.load(spark, tables_dir, T.EVENT_FACTS)


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_sessions(T.load(spark, tables_dir, T.EVENT_FACTS))


def user_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_retention(*_profiles_and_facts(spark, tables_dir))


def campaign_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.campaign_revenue(*_profiles_and_facts(spark, tables_dir))


def event_tree_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.event_tree_report(T.load(spark, tables_dir, T.EVENT_FACTS), T.load(spark, tables_dir, T.EVENT_CATALOG))


def add_daily_users(warehouse: Warehouse, run: str, facts: DataFrame) -> None:
    """Keep the user sets of the days in new facts; days that late events touch gain the users they lacked."""
    if warehouse.is_committed(run):
        return
    sets, kept = ops.daily_users(facts), warehouse.read("daily_users")
    if kept is not None:
        days = sets.select("event_date").distinct()
        sets = sets.join(kept.join(days, "event_date", "left_semi"), sets.columns, "left_anti")
    warehouse.commit(run, {"daily_users": sets})


def rolling_event_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each event family over the last day, week and 30 days, from the kept sets alone."""
    warehouse = Warehouse(spark, scratch_path(spark, "daily-users"))
    add_daily_users(warehouse, "all", T.load(spark, tables_dir, T.EVENT_FACTS))
    return ops.rolling_users(warehouse.read("daily_users"))

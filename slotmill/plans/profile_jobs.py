"""Jobs over stored profiles and the property writes of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill import tables as T
from slotmill.functions.text import cut_uid
from slotmill.operators import enrich, identity, profiles as ops, site
from slotmill.operators.events import as_of_arrival, parse_events
from slotmill.plans.ingest import event_writes
from slotmill.plans.profile_refresh import refresh_profiles, stored_profiles
from slotmill.session import materialize, scratch_path
from slotmill.sinks.warehouse import Warehouse
from slotmill.sources.reference import load_opening_balances, registered_projects

LINE_KEY = ["file_path", "line_pos"]


def _update_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update payload keys of site lines with the project of their app."""
    raw = T.load(spark, tables_dir, T.RAW_LINES)
    ups = site.rewrite_update_payloads(site.site_fields(raw), T.load(spark, tables_dir, T.IP_RANGES))
    ups = enrich.resolve_app_ids(ups, T.load(spark, tables_dir, T.APP_REGISTRY))
    return ops.payload_writes(ups)


def derive_property_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ops.derive_property_updates(T.load(spark, tables_dir, T.EVENT_FACTS))
    return out.select("project", "seq_uid", "ts_ms", "prop", "val")


def keep_declared_properties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = ops.keep_declared_properties(_update_writes(spark, tables_dir), T.load(spark, tables_dir, T.PROPERTY_DEFS))
    return kept.select(*LINE_KEY, "prop", "prop_type", "prop_func")


def coerce_property_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = ops.keep_declared_properties(_update_writes(spark, tables_dir), T.load(spark, tables_dir, T.PROPERTY_DEFS))
    out = ops.coerce_property_values(kept, as_of_arrival())
    return out.select(*LINE_KEY, "prop", "val_long", "val_str")


def active_users_job(spark: SparkSession, tables_dir: str, on: str = "2024-01-14", days: int = 60,
                     hours: int = 8) -> DataFrame:
    return ops.active_users(T.load(spark, tables_dir, T.PROFILE_VALUES), on, days, hours)


def freeze_attribution_job(spark: SparkSession, tables_dir: str, on: str = "2024-01-14") -> DataFrame:
    """Declared property writes of all events of the lines, keyed by user id, with
    referrer writes of users active on the given day removed.

    Users are matched by the first 60 characters of their uid; unknown ones get new ids.
    """
    registry = T.load(spark, tables_dir, T.APP_REGISTRY)
    events = parse_events(T.load(spark, tables_dir, T.RAW_LINES), T.load(spark, tables_dir, T.FX_RATES),
                          T.load(spark, tables_dir, T.IP_RANGES), registry)
    events = materialize(events.where(F.col("project").isNotNull()).withColumn("uid", cut_uid(F.col("uid"))), "user-events")
    ids = T.load(spark, tables_dir, T.USER_IDS).groupBy("project", cut_uid(F.col("uid")).alias("uid")).agg(
        F.min("seq_uid").alias("seq_uid"))
    assigned = identity.assign_user_ids(events.select("project", "uid"), ids).drop("is_new")
    writes = event_writes(events.join(assigned, ["project", "uid"], "left"))
    declared = ops.keep_declared_properties(writes, T.load(spark, tables_dir, T.PROPERTY_DEFS))
    typed = ops.coerce_property_values(declared, F.coalesce(as_of_arrival(), F.col("ts_ms")))
    typed = typed.withColumn("val", F.coalesce(F.col("val_long").cast("string"), "val_str"))
    out = ops.freeze_attribution(typed.withColumn("batch_date", F.lit(on).cast("date")),
                                 T.load(spark, tables_dir, T.PROFILE_VALUES), registered_projects(registry))
    return out.select("project", "seq_uid", "prop", "val")


def throttle_property_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    writes = ops.derive_property_updates(T.load(spark, tables_dir, T.EVENT_FACTS))
    reg = registered_projects(T.load(spark, tables_dir, T.APP_REGISTRY))
    out = ops.throttle_property_updates(writes, reg)
    return out.select("project", "seq_uid", "prop", "batch_date", "slot", "ts_ms", "val")


def _declared_writes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    facts = T.load(spark, tables_dir, T.EVENT_FACTS)
    writes = ops.derive_property_updates(facts)
    kept = ops.keep_declared_properties(writes, T.load(spark, tables_dir, T.PROPERTY_DEFS))
    kept = kept.withColumn("val_long", F.col("val").try_cast("long")).withColumn("val_str", F.lit(None).cast("string"))
    return kept, writes


def fold_user_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, writes = _declared_writes(spark, tables_dir)
    out = ops.fold_user_deltas(kept, touched=writes)
    return out.select("project", "batch_date", "slot", "seq_uid", "prop", "val_long", "first_ts_ms")


def late_user_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, writes = _declared_writes(spark, tables_dir)
    deltas = ops.fold_user_deltas(kept, touched=writes)
    out = ops.late_user_deltas(deltas, T.load(spark, tables_dir, T.EVENT_FACTS))
    return out.select("project", "batch_date", "slot", "seq_uid", "prop", "val_long")


def demote_inactive_users_job(spark: SparkSession, tables_dir: str, cutoff: int = 20231215000000) -> DataFrame:
    return ops.demote_inactive_users(T.load(spark, tables_dir, T.PROFILE_VALUES), cutoff)


def promote_returning_users_job(spark: SparkSession, tables_dir: str, batch_date: str = "2024-01-14") -> DataFrame:
    facts = T.load(spark, tables_dir, T.EVENT_FACTS)
    seen = facts.where(F.col("batch_date") == F.lit(batch_date).cast("date")).select("project", "seq_uid")
    reg = registered_projects(T.load(spark, tables_dir, T.APP_REGISTRY))
    return ops.promote_returning_users(T.load(spark, tables_dir, T.PROFILE_VALUES), seen, reg)


def new_users_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.new_users_per_day(T.load(spark, tables_dir, T.PROFILE_VALUES))


def refresh_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profiles after every batch of the stored event facts."""
    warehouse = Warehouse(spark, scratch_path(spark, "profiles"))
    opening = load_opening_balances(T.load(spark, tables_dir, T.OPENING_BALANCES), T.load(spark, tables_dir, T.USER_IDS))
    refresh_profiles(warehouse, "all", T.load(spark, tables_dir, T.EVENT_FACTS), T.load(spark, tables_dir, T.PROFILE_VALUES), opening,
                     T.load(spark, tables_dir, T.PROPERTY_DEFS), registered_projects(T.load(spark, tables_dir, T.APP_REGISTRY)))
    return stored_profiles(warehouse)

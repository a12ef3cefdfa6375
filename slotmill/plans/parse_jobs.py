"""Jobs over the raw log lines: parsing, enrichment and raw-volume reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill import tables as T
from slotmill.functions import json as js
from slotmill.functions.money import cents
from slotmill.functions.referrer import parse_referrer
from slotmill.functions.text import canonical_event, cut_uid
from slotmill.functions.time import slot_end_ms
from slotmill.operators import enrich, identity, site, store
from slotmill.operators import events as ev
from slotmill.plans.revenue import daily_revenue_by_channel
from slotmill.session import materialize, scratch_path
from slotmill.sources import logs, reference

LINE_KEY = ["file_path", "line_pos"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.load(spark, tables_dir, T.RAW_LINES)


def _site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.site_fields(_raw(spark, tables_dir))


def parse_site_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _site(spark, tables_dir).select(*LINE_KEY, "appid", "uid", "ref", "name", "payload", "ts")


def map_event_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.map_event_names(_site(spark, tables_dir)).select(*LINE_KEY, "levels", "value")


def expand_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fx = T.load(spark, tables_dir, T.FX_RATES)
    return site.expand_payments(_site(spark, tables_dir), fx).select(*LINE_KEY, "pos", "levels", "value")


def derive_visit_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = T.load(spark, tables_dir, T.APP_REGISTRY)
    named = site.map_event_names(_site(spark, tables_dir)).where(F.col("levels")[0] == "visit")
    return site.derive_visit_updates(enrich.resolve_app_ids(named, reg)).select(*LINE_KEY, "pos", "props")


def rewrite_update_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ips = T.load(spark, tables_dir, T.IP_RANGES)
    out = site.rewrite_update_payloads(_site(spark, tables_dir), ips)
    return out.select(*LINE_KEY, F.col("payload_map").alias("payload"))


def quarantine_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line; how many there are per app and slot is written as a table of its own."""
    rejects = materialize(ev.quarantine_rejects(_raw(spark, tables_dir)), "rejects")
    ev.reject_counts(rejects).write.parquet(scratch_path(spark, "reject-counts"))
    return rejects.select(*LINE_KEY, "log_type", "line", "reason")


def normalize_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ev.normalize_timestamps(_site(spark, tables_dir), "ts")
    return out.select(*LINE_KEY, "ts_ms", F.col("ts_status").alias("status"))


def canonicalize_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    named = site.map_event_names(_site(spark, tables_dir))
    return named.select(*LINE_KEY, cut_uid(F.col("uid")).alias("uid"), canonical_event(F.col("levels")).alias("event"))


def parse_referrers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    refs = _site(spark, tables_dir).select(F.col("ref").alias("ref_text")).distinct()
    return refs.select("ref_text", parse_referrer(F.col("ref_text")).alias("props"))


def scan_slot_logs_job(spark: SparkSession, tables_dir: str, batch_date: str = "2024-01-05",
                       slots: tuple[int, int] = (0, 287)) -> DataFrame:
    out = logs.scan_slot_logs(_raw(spark, tables_dir), batch_date, range(slots[0], slots[1] + 1))
    return out.select("appid", "log_type", "batch_date", "slot", "log_root", "line_pos", "line")


def scan_daily_logs_job(spark: SparkSession, tables_dir: str, batch_date: str = "2024-01-05") -> DataFrame:
    return logs.scan_daily_logs(_raw(spark, tables_dir), batch_date).select(
        "appid", "file_path", "line_pos", "line", "kind")


def explode_store_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.stat_data(_raw(spark, tables_dir))


def decode_count_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.decode_count_stats(store.explode_store_stats(_raw(spark, tables_dir)))


def decode_purchase_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.decode_purchase_stats(store.explode_store_stats(_raw(spark, tables_dir)))


def decode_milestone_stats_job(spark: SparkSession, tables_dir: str, legacy: bool = False) -> DataFrame:
    return store.decode_milestone_stats(store.explode_store_stats(_raw(spark, tables_dir), legacy=legacy))


def carry_stat_values_job(spark: SparkSession, tables_dir: str, carry_values: bool = True) -> DataFrame:
    return store.carry_stat_values(store.explode_store_stats(_raw(spark, tables_dir), carry_values=carry_values))


def resolve_app_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = _raw(spark, tables_dir).select("appid").distinct()
    out = enrich.resolve_app_ids(apps, T.load(spark, tables_dir, T.APP_REGISTRY))
    return out.select("appid", "project", "platform", "language", "identifier")


def discover_apps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.discover_apps(_raw(spark, tables_dir), T.load(spark, tables_dir, T.APP_REGISTRY))


def select_projects_job(spark: SparkSession, tables_dir: str, projects: list[str] | None = None,
                        start_at: str | None = "skyforge",
                        skip_apps: list[str] | None = ("orchard@web_en_s1",)) -> DataFrame:
    raw = _raw(spark, tables_dir).select(*LINE_KEY, "appid")
    withp = enrich.resolve_app_ids(raw, T.load(spark, tables_dir, T.APP_REGISTRY))
    out = enrich.select_projects(withp, projects, start_at, list(skip_apps) if skip_apps else None)
    return out.select(*LINE_KEY, "project", "appid")


def convert_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pays = _site(spark, tables_dir).where(F.col("name") == site.PAY_COMPLETE)
    m = js.json_object(F.col("payload"))
    pairs = pays.select(js.text_of(js.get(m, "gross")).alias("gross"),
                        js.text_of(js.get(m, "gcurrency")).alias("gcurrency")).distinct()
    rated = enrich.attach_rates(pairs, T.load(spark, tables_dir, T.FX_RATES), F.col("gcurrency"))
    return rated.select("gross", "gcurrency", cents(F.col("gross"), F.col("_rate")).alias("cents"))


def geolocate_ips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ups = _site(spark, tables_dir).where(F.col("name") == site.USER_UPDATE)
    m = js.json_object(F.col("payload"))
    ips = ups.select(js.integer_value(js.get(m, "geoip")).alias("ip")).where(F.col("ip").isNotNull()).distinct()
    return enrich.geolocate_ips(ips, T.load(spark, tables_dir, T.IP_RANGES))


def daily_revenue_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue_by_channel(_raw(spark, tables_dir), T.load(spark, tables_dir, T.FX_RATES))


def slot_volume_by_app_job(spark: SparkSession, tables_dir: str, late_after_ms: int = 3_600_000) -> DataFrame:
    """Distinct lines per app, format and slot, and the files that landed more
    than an hour after their slot ended."""
    lines = logs.distinct_lines(_raw(spark, tables_dir))
    late = F.unix_millis("arrived_at") > slot_end_ms(F.col("batch_date"), F.col("slot")) + F.lit(late_after_ms)
    return lines.groupBy("appid", "log_type", "batch_date", "slot").agg(
        F.count("*").alias("lines"),
        F.count_distinct(F.when(late, F.col("file_path"))).alias("late_files"),
    )


def scatter_anonymous_uids_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """One row per event of a site line (a payment can be two): whether its uid is
    anonymous and, unless it is an update, the scattered id that replaces it."""
    lines = _site(spark, tables_dir)
    named = site.map_event_names(lines).select(*LINE_KEY, F.lit(0).alias("pos"), "uid", "levels")
    pays = site.expand_payments(lines, T.load(spark, tables_dir, T.FX_RATES)).select(*LINE_KEY, "pos", "uid", "levels")
    events = named.unionByName(pays).withColumn("event", canonical_event(F.col("levels")))
    out = identity.scatter_anonymous_uids(events, seed, [*LINE_KEY, "pos"])
    return out.select(*LINE_KEY, "pos", "uid", "anon", "scattered_id")


def load_ip_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference.load_ip_ranges(T.load(spark, tables_dir, T.IP_RANGES))


def load_registry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference.load_registry(T.load(spark, tables_dir, T.APP_REGISTRY))


def load_opening_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference.load_opening_balances(T.load(spark, tables_dir, T.OPENING_BALANCES),
                                           T.load(spark, tables_dir, T.USER_IDS))

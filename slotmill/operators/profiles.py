"""User profiles: property writes from events, coercion to declared types,
attribution freezing, write throttling, per-batch folding and merging.

A *write* is ``(project, seq_uid, prop, val, ...)`` with ``val`` as text.
Declared properties come from ``property_defs``: ``prop_type`` is
``sql_datetime`` (the number yyyyMMddHHmmss at UTC+8), ``sql_bigint`` or
``sql_string``; ``prop_func`` is ``once`` (first arrival wins), ``cover``
(last arrival wins) or ``inc`` (sum).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions import json as js
from slotmill.functions.time import (
    local_datetime_number, midnight_number, normalize_ts, slot_index,
)

DATETIME, BIGINT, STRING = "sql_datetime", "sql_bigint", "sql_string"
ONCE, COVER, INC = "once", "cover", "inc"
MIN_DATETIME = 19700101000000
REFERRER_PROPS = ["ref", "ref0", "ref1", "ref2", "ref3", "ref4"]
VISIT_PREFIX = "visit."
PAY_PREFIX = "pay.gross."
BARE_PAY = "pay."
LAST_LOGIN = "last_login_time"
REGISTER = "register_time"


def _is_visit(event: Column) -> Column:
    return event.startswith(VISIT_PREFIX)


def _is_payment(event: Column) -> Column:
    return event.startswith(PAY_PREFIX) | (event == BARE_PAY)


def derive_property_updates(facts: DataFrame) -> DataFrame:
    """Property writes implied by visit and payment events.

    ``visit.*`` writes ``register_time`` and ``last_login_time``; ``pay.gross.*``
    or exactly ``pay.`` writes ``first_pay_time``, ``last_pay_time`` and
    ``pay_amount`` (the value).  Dates are yyyyMMddHHmmss text at UTC+8.
    """
    dt = local_datetime_number(F.col("ts_ms")).cast("string")
    ev = F.col("event")

    def w(prop: str, val: Column) -> Column:
        return F.struct(F.lit(prop).alias("prop"), val.alias("val"))

    writes = (
        F.when(_is_visit(ev), F.array(w(REGISTER, dt), w(LAST_LOGIN, dt)))
        .when(_is_payment(ev), F.array(w("first_pay_time", dt), w("last_pay_time", dt),
                                       w("pay_amount", F.col("value").cast("string"))))
    )
    base = facts.where(_is_visit(ev) | _is_payment(ev))
    keep = [c for c in base.columns if c not in ("prop", "val")]
    return base.select(*keep, F.inline(writes))


def keep_declared_properties(writes: DataFrame, defs: DataFrame) -> DataFrame:
    """Attach ``prop_type`` and ``prop_func`` by exact (project, prop); drop
    undeclared keys.  The definitions are a small fixed table (broadcast)."""
    d = defs.select("project", "prop", "prop_type", "prop_func").dropDuplicates(["project", "prop"])
    return writes.join(d, ["project", "prop"])


def payload_writes(updates: DataFrame) -> DataFrame:
    """One row per key of an update payload map (``payload_map``): ``prop`` and
    ``val_json`` (the JSON text of the value)."""
    keep = [c for c in updates.columns if c != "payload_map"]
    # explode_outer + filter: a plain explode would infer a size() filter that
    # is pushed below the payload rewrite and evaluates it twice.
    out = updates.select(*keep, F.explode_outer("payload_map").alias("prop", "val_json"))
    return out.where(F.col("prop").isNotNull())


def coerce_property_values(writes: DataFrame, as_of_ms: Column) -> DataFrame:
    """Keep writes whose JSON value (``val_json``) converts to the declared type
    (``prop_type``), as ``val_long`` or ``val_str``; a failure drops that
    property only.

    Datetimes: 14 characters are read as the number itself, anything else goes
    through the timestamp rule and becomes yyyyMMddHHmmss at UTC+8; values
    below 19700101000000 are dropped.  Bigints: a JSON integer or integer text.
    Strings: a JSON string, lower-cased (not trimmed), dropped when blank.
    """
    staged = writes.withColumn("_v", F.try_parse_json(F.col("val_json")))
    staged = staged.withColumn("_txt", js.text_of(F.col("_v")))
    txt = F.col("_txt")
    staged = staged.withColumn("_ts", F.when(F.length(txt) != 14, normalize_ts(txt, as_of_ms)["ts_ms"]))
    as_number = F.when(txt.rlike("^[+-]?[0-9]+$"), txt.try_cast("long"))
    dt = F.when(F.length(txt) == 14, as_number).otherwise(
        F.when(txt.isNotNull(), local_datetime_number(F.col("_ts"))))
    dt = F.when(dt >= MIN_DATETIME, dt)
    s = F.when(js.is_string(F.col("_v")), F.lower(txt))
    s = F.when(F.regexp_replace(s, r"^[\x00-\x20]+|[\x00-\x20]+$", "") != "", s)
    t = F.col("prop_type")
    val_long = F.when(t == DATETIME, dt).when(t == BIGINT, js.integer_value(F.col("_v")))
    val_str = F.when(t == STRING, s)
    # The generator keeps the test below from being pushed into the conversion, which would repeat it many times over.
    value = F.array(F.struct(val_long.cast("long").alias("val_long"), val_str.cast("string").alias("val_str")))
    keep = [c for c in writes.columns if c not in ("val_long", "val_str")]
    out = staged.select(*keep, F.explode_outer(value).alias("_val")).select(*keep, "_val.*")
    return out.where(F.col("val_long").isNotNull() | F.col("val_str").isNotNull())


def active_users(profiles: DataFrame, on: date | str, days: int = 60, hours: int = 8) -> DataFrame:
    """Users whose last login is >= midnight - days and < midnight - hours."""
    return active_on(profiles, F.lit(str(on)).cast("date"), days, hours).select("project", "seq_uid").distinct()


def _active_window(d: Column, days: int, hours: int) -> tuple[Column, Column]:
    lo = midnight_number(F.date_sub(d, days))
    back = F.date_sub(d, (hours + 23) // 24)
    hi = midnight_number(back) + F.lit(((24 * ((hours + 23) // 24) - hours) * 10000))
    return lo, hi


def active_on(profiles: DataFrame, d: Column, days: int = 60, hours: int = 8) -> DataFrame:
    lo, hi = _active_window(d, days, hours)
    ll = profiles.where(F.col("prop") == LAST_LOGIN)
    return ll.where((F.col("val_long") >= lo) & (F.col("val_long") < hi))


def freeze_attribution(writes: DataFrame, profiles: DataFrame, registry_flags: DataFrame,
                       days: int = 60, hours: int = 8) -> DataFrame:
    """Drop referrer writes (``ref``, ``ref0``..``ref4``, as a group) of users
    active on the write's batch date, except in exempt projects.

    The active test joins each user's stored last login once; referrer writes
    themselves never make a user active.
    """
    ll = profiles.where(F.col("prop") == LAST_LOGIN).groupBy("project", "seq_uid").agg(
        F.max("val_long").alias("_last_login"))
    is_ref = F.col("prop").isin(*REFERRER_PROPS)
    refs = writes.where(is_ref)
    others = writes.where(~is_ref)
    flags = registry_flags.select(F.col("project").alias("_fp"), F.col("ref_exempt").alias("_exempt"))
    refs = refs.join(flags, refs["project"] == flags["_fp"], "left").drop("_fp")
    refs = refs.join(ll, ["project", "seq_uid"], "left")
    lo, hi = _active_window(F.col("batch_date"), days, hours)
    active = F.coalesce((F.col("_last_login") >= lo) & (F.col("_last_login") < hi), F.lit(False))
    kept = refs.where(F.coalesce(F.col("_exempt"), F.lit(False)) | ~active).drop("_exempt", "_last_login")
    return others.unionByName(kept)


THROTTLE_NEVER_RESET = ["register_time", "first_pay_time", "nation", "geoip"]
THROTTLE_HOURLY = ["last_login_time"]
THROTTLE_FOUR_HOURLY = ["platform", "version", "identifier", "language"]


def throttle_epoch(prop: Column, batch_date: Column, slot: Column) -> Column:
    """Epoch of a throttled property write, or null when it is not throttled."""
    n = slot_index(batch_date, slot)
    return (
        F.when(prop.isin(*THROTTLE_NEVER_RESET), F.lit(0).cast("long"))
        .when(prop.isin(*THROTTLE_HOURLY), F.floor(n / 12).cast("long"))
        .when(prop.isin(*THROTTLE_FOUR_HOURLY), F.floor((n + 1) / 48).cast("long"))
    )


THROTTLE_KEY = ["project", "seq_uid", "prop", "epoch"]


def throttled_keys(kept: DataFrame, registry_flags: DataFrame) -> DataFrame:
    """What later runs must know of the writes that ``throttle_property_updates`` kept: their user, property, epoch and slot."""
    opted = registry_flags.where("throttled").select("project")
    keys = kept.join(opted, "project", "left_semi").withColumn("epoch", throttle_epoch(F.col("prop"), F.col("batch_date"), F.col("slot")))
    return keys.where(F.col("epoch").isNotNull()).select(*THROTTLE_KEY, "batch_date", "slot")


def throttle_property_updates(writes: DataFrame, registry_flags: DataFrame,
                              exempt_props: DataFrame | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """In opted-in projects keep only the first write per user, property and
    epoch in (batch_date, slot, ts_ms, event) order, across all batches.

    ``earlier`` holds the ``throttled_keys`` of runs before this one, whose epochs take no more writes.

    The first write is found with ``min_by`` in a grouped aggregation, which
    combines map-side, so a very active user does not make one task hot.
    """
    flags = registry_flags.select(F.col("project").alias("_fp"), F.col("throttled").alias("_thr"))
    w = writes.join(flags, writes["project"] == flags["_fp"], "left").drop("_fp")
    epoch = F.when(F.coalesce(F.col("_thr"), F.lit(False)), throttle_epoch(F.col("prop"), F.col("batch_date"),
                                                                          F.col("slot")))
    w = w.withColumn("_epoch", epoch).drop("_thr")
    if exempt_props is not None:
        ex = exempt_props.select("project", "prop", F.lit(True).alias("_ex"))
        w = w.join(ex, ["project", "prop"], "left").withColumn(
            "_epoch", F.when(F.col("_ex").isNull(), F.col("_epoch"))).drop("_ex")
    free = w.where(F.col("_epoch").isNull()).drop("_epoch")
    cols = free.columns
    order = F.struct("batch_date", "slot", "ts_ms", "event", "val")
    firsts = (
        w.where(F.col("_epoch").isNotNull())
        .groupBy("project", "seq_uid", "prop", "_epoch")
        .agg(F.min_by(F.struct(*cols), order).alias("_w"))
    )
    if earlier is not None:
        taken = earlier.select(*THROTTLE_KEY).withColumnRenamed("epoch", "_epoch")
        firsts = firsts.join(taken, ["project", "seq_uid", "prop", "_epoch"], "left_anti")
    return free.unionByName(firsts.select("_w.*").select(*cols))


def fold_user_deltas(writes: DataFrame, batch_keys: list[str] | None = None,
                     touched: DataFrame | None = None) -> DataFrame:
    """One value per batch, user and property by merge rule, in arrival order.

    ``writes`` carry ``val_long``/``val_str``, ``prop_func``, ``ts_ms`` and the
    arrival-order columns ``ts_ms, event, value``.  ``first_ts_ms`` is the
    smallest ``ts_ms`` of the user's visit, payment or update events in the
    batch (``touched``, default the writes), even those that set nothing; it is
    null for a user with writes but none of these events.
    """
    keys = batch_keys or ["batch_date", "slot"]
    order = F.struct("ts_ms", "event", "value", "val_long", "val_str")
    grouped = writes.groupBy("project", *keys, "seq_uid", "prop").agg(
        F.first("prop_func").alias("prop_func"),
        F.min_by(F.struct("val_long", "val_str"), order).alias("_first"),
        F.max_by(F.struct("val_long", "val_str"), order).alias("_last"),
        F.try_sum("val_long").alias("_sum"),
    )
    func = F.col("prop_func")
    val_long = (F.when(func == ONCE, F.col("_first.val_long")).when(func == INC, F.col("_sum"))
                .otherwise(F.col("_last.val_long")))
    val_str = F.when(func == ONCE, F.col("_first.val_str")).when(func == INC, F.lit(None)).otherwise(
        F.col("_last.val_str"))
    out = grouped.select("project", *keys, "seq_uid", "prop", val_long.cast("long").alias("val_long"),
                         val_str.cast("string").alias("val_str"))
    src = touched if touched is not None else writes
    first_ts = src.groupBy("project", *keys, "seq_uid").agg(F.min("ts_ms").alias("first_ts_ms"))
    return out.join(first_ts, ["project", *keys, "seq_uid"], "left")


def late_user_deltas(deltas: DataFrame, facts: DataFrame, batch_keys: list[str] | None = None) -> DataFrame:
    """Whole batch deltas of users with a late visit or payment in that batch;
    the deltas also stay in the main output."""
    keys = batch_keys or ["batch_date", "slot"]
    ev = F.col("event")
    late = facts.where((_is_visit(ev) | _is_payment(ev)) & (F.col("event_date") < F.col("batch_date"))).select(
        "project", *keys, "seq_uid").distinct()
    return deltas.join(late, ["project", *keys, "seq_uid"], "left_semi")


def merge_profiles(profiles: DataFrame, deltas: DataFrame, defs: DataFrame) -> DataFrame:
    """Apply deltas to stored profiles: ``once`` keeps a stored value, ``cover``
    takes the delta, ``inc`` adds (null counts as 0); one-sided keys keep their
    side.  Stated as one union and one grouped aggregation (a single shuffle)."""
    key = ["project", "seq_uid", "prop"]
    def side(df: DataFrame, tag: int) -> DataFrame:
        return df.select(*key, "val_long", "val_str", F.lit(tag).alias("_side"))

    both = side(profiles, 0).unionByName(side(deltas, 1))
    g = both.groupBy(*key).agg(
        F.max_by(F.struct("val_long", "val_str"), F.when(F.col("_side") == 0, F.lit(1))).alias("_old"),
        F.max_by(F.struct("val_long", "val_str"), F.when(F.col("_side") == 1, F.lit(1))).alias("_new"),
        F.max(F.when(F.col("_side") == 0, F.lit(True))).alias("_has_old"),
        F.max(F.when(F.col("_side") == 1, F.lit(True))).alias("_has_new"),
    )
    d = defs.select("project", "prop", "prop_func").dropDuplicates(["project", "prop"])
    g = g.join(d, ["project", "prop"], "left")
    has_old = F.coalesce(F.col("_has_old"), F.lit(False)) & (
        F.col("_old.val_long").isNotNull() | F.col("_old.val_str").isNotNull())
    has_new = F.coalesce(F.col("_has_new"), F.lit(False))
    func = F.col("prop_func")
    old_l, old_s, new_l, new_s = F.col("_old.val_long"), F.col("_old.val_str"), F.col("_new.val_long"), F.col("_new.val_str")
    val_long = (
        F.when(~has_new, old_l)
        .when(~F.coalesce(F.col("_has_old"), F.lit(False)), new_l)
        .when(func == ONCE, F.when(has_old, old_l).otherwise(new_l))
        .when(func == INC, F.coalesce(old_l, F.lit(0)) + F.coalesce(new_l, F.lit(0)))
        .otherwise(new_l)
    )
    val_str = (
        F.when(~has_new, old_s)
        .when(~F.coalesce(F.col("_has_old"), F.lit(False)), new_s)
        .when(func == ONCE, F.when(has_old, old_s).otherwise(new_s))
        .when(func == INC, F.lit(None))
        .otherwise(new_s)
    )
    return g.select(*key, val_long.cast("long").alias("val_long"), val_str.cast("string").alias("val_str"))


def _with_user_flag(profiles: DataFrame, flag: Column, name: str) -> DataFrame:
    per_user = profiles.groupBy("project", "seq_uid").agg(F.bool_or(flag).alias(name))
    return profiles.join(per_user, ["project", "seq_uid"])


def distinct_profile_rows(profiles: DataFrame) -> DataFrame:
    """Stored rows equal in (project, seq_uid, prop) are copies: keep one."""
    return profiles.dropDuplicates(["project", "seq_uid", "prop"])


def demote_inactive_users(profiles: DataFrame, cutoff: int) -> DataFrame:
    """Users whose last login is before ``cutoff`` (yyyyMMddHHmmss) move to the
    cold tier with all their properties; users without one stay."""
    p = distinct_profile_rows(profiles)
    flag = (F.col("prop") == LAST_LOGIN) & (F.col("val_long") < cutoff)
    p = _with_user_flag(p, F.coalesce(flag, F.lit(False)), "_demote")
    tier = F.when(F.col("_demote"), F.lit("cold")).otherwise(F.col("tier"))
    return p.select("project", "seq_uid", "prop", "val_long", "val_str", tier.alias("tier"))


def promote_returning_users(profiles: DataFrame, seen: DataFrame, registry_flags: DataFrame) -> DataFrame:
    """Seen users of non-exempt projects with no hot ``register_time`` row and
    some cold rows move back to the hot tier with all their rows."""
    p = distinct_profile_rows(profiles)
    per_user = p.groupBy("project", "seq_uid").agg(
        F.bool_or((F.col("prop") == REGISTER) & (F.col("tier") == "hot")).alias("_hot_reg"),
        F.bool_or(F.col("tier") == "cold").alias("_cold"),
    )
    cand = per_user.where(~F.col("_hot_reg") & F.col("_cold")).join(
        seen.select("project", "seq_uid").distinct(), ["project", "seq_uid"], "left_semi")
    flags = registry_flags.select("project", "ref_exempt")
    cand = cand.join(flags, "project", "left").where(~F.coalesce(F.col("ref_exempt"), F.lit(False)))
    out = p.join(cand.select("project", "seq_uid", F.lit(True).alias("_promote")), ["project", "seq_uid"], "left")
    tier = F.when(F.col("_promote"), F.lit("hot")).otherwise(F.col("tier"))
    return out.select("project", "seq_uid", "prop", "val_long", "val_str", tier.alias("tier"))


def new_users_per_day(profiles: DataFrame) -> DataFrame:
    from slotmill.functions.time import datetime_number_to_date
    reg = profiles.where((F.col("prop") == REGISTER) & F.col("val_long").isNotNull())
    return reg.groupBy("project", datetime_number_to_date(F.col("val_long")).alias("reg_date")).agg(
        F.count_distinct("seq_uid").alias("users"))

"""The slot ingest: raw lines of one or more five-minute slots become event
facts, late copies, profile deltas, catalog updates, ledger changes, new ids,
rejected lines and an audit.

``process_batch`` is a pure DataFrame function shared by the batch job,
slot replays and the streaming ingest.  Several slots may be processed at
once: every result is keyed by ``(batch_date, slot)`` and every order-
dependent step (ids, ledger, catalog admission, throttling, folding) follows
the arrival order ``(batch_date, slot, ts_ms, event)``.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.time import local_date
from slotmill.operators import catalog as catalog_ops
from slotmill.operators import events as ev
from slotmill.operators import facts as fact_ops
from slotmill.operators import identity
from slotmill.operators import ledger
from slotmill.operators import profiles as prof
from slotmill.operators import runs
from slotmill.operators.store import PROPS_TYPE
from slotmill.session import materialize
from slotmill.sinks.warehouse import Warehouse
from slotmill.sources.logs import distinct_lines
from slotmill.sources.reference import registered_projects

BATCH = ["batch_date", "slot"]


@dataclass
class StoredState:
    """The stored tables an ingest reads besides the raw lines.

    ``balances`` are the coin balances of users before the run (``project, seq_uid,
    opening, bought, promo``) and ``throttled`` the ``throttled_keys`` of earlier runs.
    """

    registry: DataFrame
    property_defs: DataFrame
    fx_rates: DataFrame
    ip_ranges: DataFrame
    catalog: DataFrame
    user_ids: DataFrame
    profiles: DataFrame
    balances: DataFrame
    throttled: DataFrame | None = None

    def after_runs(self, warehouse: Warehouse, before: tuple[str, int] | None = None) -> StoredState:
        """The state that committed runs left behind; for redoing slots, as it was ``before`` the first of them."""
        ids, by_slot = warehouse.read("new_ids"), warehouse.read("wallets", before)
        return replace(
            self,
            catalog=self.catalog if (catalog := warehouse.latest("catalog")) is None else catalog,
            user_ids=self.user_ids if ids is None else self.user_ids.select("project", "uid", "seq_uid").union(
                ids.select("project", "uid", "seq_uid")),
            balances=self.balances if by_slot is None else ledger.current_balances(self.balances, by_slot),
            throttled=warehouse.read("throttled", before),
        )


def event_writes(events: DataFrame) -> DataFrame:
    """Profile writes of visit and payment events plus update payload keys,
    with the JSON text of each value and the arrival-order columns."""
    base = ["project", "batch_date", "slot", "seq_uid", "ts_ms", "event", "value", "arrived_at"]
    derived = prof.derive_property_updates(events.select(*base)).withColumnRenamed("val", "val_json")
    ups = events.where(F.col("props").isNotNull()).select(*base, F.explode_outer("props").alias("prop", "val_json"))
    ups = ups.where(F.col("prop").isNotNull())
    return derived.select(*base, "prop", "val_json").unionByName(ups)


def process_batch(raw: DataFrame, state: StoredState, run_type: str = "Normal", seed: int = 42,
                  max_total: int = catalog_ops.NO_CAP, max_children: int = catalog_ops.NO_CAP,
                  as_of_ms: int = 0, throttle: bool = True) -> dict[str, DataFrame]:
    """Run the ingest over raw lines; returns the named output DataFrames.

    ``as_of_ms`` is the run's clock (normally the end of its last slot): it
    stamps catalog entries and decides which entries are stale.  Every event
    name is admitted unless ``max_total`` or ``max_children`` cap the catalog.
    """
    # Each line is parsed once; events, rejects and the audit all read the stored result.
    parsed = ev.parse_lines(distinct_lines(raw), state.fx_rates, state.ip_ranges, state.registry)
    parsed = materialize(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), "ingest-lines")
    events = ev.events_of(parsed).where(F.col("project").isNotNull())
    # Ids, the ledger and the facts each read the events, whose names and times are costly to make.
    events = identity.scatter_anonymous_uids(events, seed).select(
        "project", "appid", *BATCH, "uid", "scattered_id", "ts_ms", "event", "value", "arrived_at", "props")
    events = materialize(events, "ingest-events")

    # Updates of anonymous users keep their literal uid, so it needs an id too.
    pairs = events.where(F.col("scattered_id").isNull()).select("project", "uid", *BATCH)
    assigned = materialize(identity.assign_user_ids(pairs, state.user_ids), "ingest-ids")
    events = events.join(assigned.select("project", "uid", F.col("seq_uid").alias("_id")), ["project", "uid"], "left")
    events = events.withColumn("seq_uid", F.coalesce(F.col("scattered_id"), F.col("_id"))).where(F.col("seq_uid").isNotNull())

    # Ledger: balances move before admission, so rejected coin events still count.
    coins = ledger.coin_events(events.select("project", "seq_uid", "batch_date", "slot", "ts_ms", "event", "value"))
    folded = materialize(ledger.fold_wallets(coins, state.balances), "ingest-ledger")
    cost_events = ledger.emit_cost_events(folded.where(F.col("kind") == "spend"), keep=BATCH)
    fact_cols = ["project", "seq_uid", "event", "value", "ts_ms", "batch_date", "slot"]
    stream = events.select(*fact_cols, "props", "arrived_at", "appid").unionByName(
        cost_events.select(*fact_cols).withColumn("props", F.lit(None).cast(PROPS_TYPE))
        .withColumn("arrived_at", F.lit(None).cast("timestamp")).withColumn("appid", F.lit(None).cast("string")))

    stream = materialize(stream, "ingest-stream")
    admission = materialize(catalog_ops.admit_event_types(stream, state.catalog, max_total, max_children),
                            "ingest-admission")
    routed = catalog_ops.route_by_run_type(stream, admission, run_type)

    facts = fact_ops.build_event_facts(routed["facts"].select(*fact_cols))
    facts = facts.select("project", "event_date", "event", "seq_uid", "sampling_uid", "ts_ms", "value", *BATCH)

    writes = event_writes(routed["profiles"])
    balance_updates = ledger.balance_updates(folded)
    coin_writes = balance_updates.select(
        "project", "batch_date", "slot", "seq_uid", "ts_ms", "event", F.lit(0).cast("long").alias("value"),
        F.lit(None).cast("timestamp").alias("arrived_at"), "prop", F.col("val_long").cast("string").alias("val_json"))
    writes = writes.unionByName(coin_writes)
    flags = registered_projects(state.registry)
    declared = prof.keep_declared_properties(writes, state.property_defs)
    clock = F.coalesce(F.unix_millis("arrived_at"), F.col("ts_ms"))
    typed = materialize(prof.coerce_property_values(declared, clock).withColumnRenamed("val_json", "val"), "ingest-writes")
    typed = prof.freeze_attribution(typed, state.profiles, flags)
    if throttle:
        # Stored, since the deltas and the keys for later runs both need the writes that are left.
        typed = materialize(prof.throttle_property_updates(typed, flags, earlier=state.throttled), "ingest-kept-writes")
    touched = routed["profiles"].where(
        F.col("event").startswith("visit.") | F.col("event").startswith("pay.gross.")
        | F.col("event").isin("pay.", "update.")).select("project", *BATCH, "seq_uid", "ts_ms")
    # A coin event implies an update of its user, who may have no other event in the batch.
    touched = touched.unionByName(coin_writes.select(*touched.columns))
    deltas = materialize(prof.fold_user_deltas(typed, touched=touched), "ingest-deltas")
    late_deltas = prof.late_user_deltas(
        deltas, routed["profiles"].withColumn("event_date", local_date(F.col("ts_ms"))))

    evictions = catalog_ops.evict_stale_event_types(state.catalog, admission, as_of_ms)
    catalog = state.catalog
    if run_type == "Normal":
        catalog = catalog_ops.upsert_event_catalog(catalog, admission.where(F.col("status").isin("known", "new")), as_of_ms)
        catalog = catalog.join(evictions.select("project", "event"), ["project", "event"], "left_anti")

    rejects = ev.rejected_lines(parsed)
    return {
        "facts": facts,
        "late_facts": fact_ops.late_events(facts),
        "deltas": deltas,
        "late_deltas": late_deltas,
        "catalog": catalog,
        "admission": admission,
        "new_ids": assigned.where(F.col("is_new")),
        "wallets": ledger.slot_balances(folded),
        "balance_updates": balance_updates,
        "throttled": prof.throttled_keys(typed, flags),
        "rejects": rejects,
        "reject_counts": ev.reject_counts(rejects),
        "audit": runs.audit_ingest(parsed, stream.where(F.col("appid").isNotNull()), rejects, admission),
        "evictions": evictions,
    }


def run_batch(warehouse: Warehouse, run: str, raw: DataFrame, state: StoredState, as_of_ms: int, run_type: str = "Normal",
              slots: DataFrame | None = None, source: str = "batch", projects: list[str] | None = None) -> None:
    """Ingest raw lines and commit all outputs with a run record per slot; nothing happens if the run was committed before.

    ``state`` holds the tables from before the first run; what committed runs added is read
    from the warehouse. With ``slots`` (``batch_date``, ``slot``) the run redoes these slots, of
    all ``projects`` or those listed: it starts from the balances and writes
    before the first of them, and its rows replace what any earlier run wrote for them.
    """
    if warehouse.is_committed(run):
        return
    started = time.time()
    redone = before = None
    if slots is not None:
        first = slots.agg(F.min(F.struct(*BATCH)).alias("s")).first()["s"]
        before = None if first is None else (str(first["batch_date"]), first["slot"])
        owners = F.array(*[F.lit(p).cast("string") for p in projects or [None]])
        redone = slots.select(*BATCH, F.explode(owners).alias("owner"))
    outputs = process_batch(raw, state.after_runs(warehouse, before), run_type=run_type, as_of_ms=as_of_ms)
    done = slots if slots is not None else raw.select(*BATCH).distinct()
    elapsed = F.lit(int((time.time() - started) * 1000)).cast("long")
    outputs["run_log"] = runs.run_records(done, source, run_type, elapsed, slots is not None, projects is None)
    warehouse.commit(run, outputs, redone)

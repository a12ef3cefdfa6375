"""The ingest keeps good rows beside bad ones, and what other runs wrote.

All log lines, users and amounts below are made up for the tests.
"""

import json
from datetime import date
from slotmill.operators import facts
from slotmill.plans.ingest import StoredState, process_batch
from tests.test_worked_cases import REGISTRY_SCHEMA, _fx, _ips, _raw


def test_range_over_two_projects_keeps_all_dates(spark):
    rows = [(p, date(2024, 1, d), "visit.", 1, 5, 1) for p in ("a", "b", "c") for d in (1, 5, 9)]
    df = spark.createDataFrame(rows, "project string, event_date date, event string, seq_uid long, ts_ms long, value long")
    found = facts.scan_event_range(df, ("a", "2024-01-05", "", 0), ("b", "2024-01-05", "", 0), 100)
    assert sorted((r.project, r.event_date.day) for r in found.collect()) == [("a", 5), ("a", 9), ("b", 1)]


def test_coin_changes_and_anonymous_updates_reach_the_deltas(spark):
    lines = [
        "x\tu1\t\taudit.produce.buy.coin.shop\t{}\t1704067200",
        'x\trandom\t\tuser.update\t{"grade":3}\t1704067200',
    ]
    kinds = "project string, prop string, prop_type string, prop_func string, prop_orig string, prop_alias string"
    state = StoredState(
        registry=spark.createDataFrame([("farm", ["farm@web_us_s1"], False, False, False)], REGISTRY_SCHEMA),
        property_defs=spark.createDataFrame([("farm", "coin_buy", "sql_bigint", "inc", "sys", None), ("farm", "grade", "sql_bigint", "cover", "sys", None)], kinds),
        fx_rates=_fx(spark), ip_ranges=_ips(spark),
        catalog=spark.createDataFrame([], "project string, levels array<string>, event string, last_update_ms long, deleted boolean"),
        user_ids=spark.createDataFrame([(7, "farm", "u0")], "seq_uid long, project string, uid string"),
        profiles=spark.createDataFrame([], "project string, seq_uid long, prop string, val_long long, val_str string, tier string"),
        balances=spark.createDataFrame([], "project string, seq_uid long, opening long, bought long, promo long"))
    deltas = process_batch(_raw(spark, lines), state)["deltas"].collect()
    assert sorted((r.prop, r.val_long, r.first_ts_ms) for r in deltas) == [("coin_buy", 0, 1704067200000), ("grade", 3, 1704067200000)]
    assert all(r.seq_uid > 7 for r in deltas)

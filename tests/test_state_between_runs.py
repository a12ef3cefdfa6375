"""Runs that follow each other leave what one run would, also after a crash or a replay.

All log lines, users and amounts below are made up for the tests.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from slotmill.plans.ingest import StoredState, process_batch
from tests.test_worked_cases import REGISTRY_SCHEMA, _fx, _ips, _raw

DAY = date(2024, 1, 2)
# Slot 1 buys coins and spends some; slot 2 spends more than the opening balance and brings a new user.
SLOTS = {
    1: ["x\tu1\t\taudit.produce.buy.coin.shop\t{}\t1704125100", "x\tu2\t\taudit.consume.cost.coin.x\t{}\t1704125101",
        "x\tu1\tsgfrom=Mail\tuser.visit\t{}\t1704125102", "x\tbad line"],
    2: ["x\tu2\t\taudit.consume.cost.coin.x\t{}\t1704125401", "x\tu3\t\tquest.done\t{}\t1704125402",
        "x\tu1\t\tuser.visit\t{}\t1704125403"],
}
PROPS = ["coin_buy", "coin_promotion", "coin_initialstatus", "register_time", "last_login_time", "ref"]
TABLES = ["facts", "deltas", "new_ids", "wallets", "throttled", "rejects"]


@pytest.fixture(scope="module")
def state(spark):
    kinds = "project string, prop string, prop_type string, prop_func string, prop_orig string, prop_alias string"
    defs = [("farm", p, "sql_string" if p == "ref" else "sql_bigint", "cover", "sys", None) for p in PROPS]
    return StoredState(
        registry=spark.createDataFrame([("farm", ["farm@web_us_s1"], False, True, False)], REGISTRY_SCHEMA),
        property_defs=spark.createDataFrame(defs, kinds), fx_rates=_fx(spark), ip_ranges=_ips(spark),
        catalog=spark.createDataFrame([], "project string, levels array<string>, event string, last_update_ms long, deleted boolean"),
        user_ids=spark.createDataFrame([(7, "farm", "u2")], "seq_uid long, project string, uid string"),
        profiles=spark.createDataFrame([], "project string, seq_uid long, prop string, val_long long, val_str string, tier string"),
        balances=spark.createDataFrame([("farm", 7, 5, 0, 0)], "project string, seq_uid long, opening long, bought long, promo long"))


def _lines(spark, *slots):
    from functools import reduce
    parts = [_raw(spark, SLOTS[s]).withColumn("slot", F.lit(s)).withColumn("file_path", F.lit(f"/{s}.log")) for s in slots]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _rows(warehouse):
    found = {}
    for name in TABLES:
        rows = warehouse.read(name)
        found[name] = sorted(repr(r) for r in rows.select(*sorted(rows.columns)).collect())
    found["catalog"] = sorted(r.event for r in warehouse.latest("catalog").collect())
    return found


def test_throttling_is_not_repeated_for_the_keys_of_later_runs(spark, state):
    keys = process_batch(_lines(spark, 1, 2), state)["throttled"]
    assert any("ingest-kept-writes" in path for path in keys.inputFiles())
    assert sorted((r.prop, r.slot) for r in keys.collect()) == [("last_login_time", 1), ("register_time", 1)]

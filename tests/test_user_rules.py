"""Merge rules, write throttling and the ordered coin fold on small rows with values worked out by hand.

All users and amounts below are made up for the tests.
"""

from datetime import date

from slotmill.operators import profiles

DAY = date(2024, 1, 2)


def test_folding_by_merge_rule(spark):
    writes = [("p", DAY, 1, 7, prop, ts, "visit.", 0, val, None, rule)
              for prop, rule in (("born", "once"), ("seen", "cover"), ("paid", "inc")) for ts, val in ((30, 5), (10, 2), (20, 9))]
    writes += [("p", DAY, 2, 7, "paid", 40, "visit.", 0, 4, None, "inc"), ("p", DAY, 1, 8, "paid", 50, "update.", 0, 2**63 - 1, None, "inc")]
    df = spark.createDataFrame(writes, "project string, batch_date date, slot int, seq_uid long, prop string, ts_ms long, event string, "
                                       "value long, val_long long, val_str string, prop_func string")
    touched = df.where("seq_uid = 7").select("project", "batch_date", "slot", "seq_uid", "ts_ms")
    found = {(r.slot, r.seq_uid, r.prop): (r.val_long, r.first_ts_ms) for r in profiles.fold_user_deltas(df, touched=touched).collect()}
    assert found == {(1, 7, "born"): (2, 10), (1, 7, "seen"): (5, 10), (1, 7, "paid"): (16, 10), (2, 7, "paid"): (4, 40),
                     (1, 8, "paid"): (2**63 - 1, None)}


def test_throttling_keeps_the_first_write_of_an_epoch(spark):
    writes = [(project, DAY, slot, 7, prop, slot, "visit.", f"{slot}") for project in ("busy", "calm")
              for prop in ("register_time", "last_login_time", "grade") for slot in (13, 0, 11)]
    df = spark.createDataFrame(writes, "project string, batch_date date, slot int, seq_uid long, prop string, ts_ms long, event string, val string")
    flags = spark.createDataFrame([("busy", True), ("calm", False)], "project string, throttled boolean")
    kept = profiles.throttle_property_updates(df, flags).collect()
    assert len([r for r in kept if r.project == "calm"]) == 9
    assert sorted((r.prop, r.slot) for r in kept if r.project == "busy") == [
        ("grade", 0), ("grade", 11), ("grade", 13), ("last_login_time", 0), ("last_login_time", 13), ("register_time", 0)]

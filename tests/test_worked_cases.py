"""Worked cases of the parsing and enrichment rules on small rows built here.

All log lines, app ids and users below are made up for the tests.
"""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from slotmill.functions.text import canonical_event
from slotmill.functions.time import local_datetime_number, normalize_ts, slot_of
from slotmill.operators import enrich

AS_OF = 1704200000000
RAW_SCHEMA = ("file_path string, line_pos bigint, appid string, log_type string, log_root string, "
              "batch_date date, slot int, arrived_at timestamp, line string")
REGISTRY_SCHEMA = "project string, app_ids array<string>, ignored boolean, throttled boolean, ref_exempt boolean"
ARRIVED = datetime.fromtimestamp(AS_OF / 1000, tz=timezone.utc)


def _raw(spark, lines, log_type="site", appid="farm@web_us_s1"):
    rows = [(f"/r/{log_type}/{appid}/2024/01/ea_data_02/1.log", i, appid, log_type, "/r", date(2024, 1, 2), 1,
             ARRIVED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _fx(spark):
    return spark.createDataFrame([("USD", 1.0), ("EUR", 0.8)], "currency string, rate double")


def _ips(spark):
    return spark.createDataFrame([(16777216, 16777471, "AU"), (16777472, 16778239, "CN")],
                                 "ip_from bigint, ip_to bigint, country string")


def test_timestamps(spark):
    cases = [("1704067200", 1704067200000, 20240101080000, 96), ("1704124799999", 1704124799999, 20240101235959, 287),
             ("1704124800", 1704124800000, 20240102000000, 0), ("12345", 0, 19700101080000, 96),
             ("abc", 0, 19700101080000, 96), ("9999999999", AS_OF, 20240102205320, 250),
             ("abcdefghij", AS_OF, 20240102205320, 250), (None, AS_OF, 20240102205320, 250)]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts string")
    nts = normalize_ts(F.col("ts"), F.lit(AS_OF))["ts_ms"]
    got = df.select(nts.alias("ms"), local_datetime_number(nts).alias("dt"), slot_of(nts).alias("slot")).collect()
    assert [(r.ms, r.dt, r.slot) for r in got] == [c[1:] for c in cases]


def test_app_ids(spark):
    reg = spark.createDataFrame([("farm", ["farm@web_de"], False, False, False)], REGISTRY_SCHEMA)
    apps = spark.createDataFrame([("farm@web_us_s1_eu",), ("farm@web_de",), ("farm",), ("other@web_de_1",)],
                                 "appid string")
    got = {r.appid: (r.project, r.platform, r.language, r.identifier)
           for r in enrich.resolve_app_ids(apps, reg).collect()}
    assert got == {"farm@web_us_s1_eu": ("farm", "web", "en", "s1_eu"), "farm@web_de": ("farm", "web", "de", None),
                   "farm": ("farm", None, None, None)}


def test_ip_lookup(spark):
    ranges = spark.createDataFrame([(1180672000, 1180680000, "US"), (16777472, 16778239, "CN"),
                                    (16819968, 16820223, "TH")], "ip_from bigint, ip_to bigint, country string")
    ips = spark.createDataFrame([(1180673756,), (16777472,), (16819984,), (3232235619,), (86843393,), (5,)], "ip bigint")
    got = {r.ip: (r.country, r.in_domain) for r in enrich.geolocate_ips(ips, ranges).collect()}
    assert got == {1180673756: ("US", True), 16777472: ("CN", True), 16819984: ("TH", True),
                   3232235619: (None, True), 86843393: (None, True), 5: (None, False)}


def test_event_names_stop_at_the_first_empty_level(spark):
    cases = [(None, None), ([], ""), (["a"], "a."), (["a.b", "c d", "Z_9"], "ab.cd.Z_9."), (["a", None, "c"], "a."), (["a", "..", "c"], "a."),
             (["", "b"], ""), (list("abcdefg"), "a.b.c.d.e.f."), (["x" * 250, "y" * 9], "x" * 250 + ".yyyyy")]
    df = spark.createDataFrame(cases, "levels array<string>, name string")
    assert [r.found for r in df.select(canonical_event(F.col("levels")).alias("found")).collect()] == [name for _, name in cases]

"""Site lines: six tab-separated fields ``app, uid, referrer, name, payload, ts``.

Field 1 is ignored; the row's app id (from the path) decides the tenant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions import json as js
from slotmill.functions.money import cents
from slotmill.functions.referrer import with_referrer
from slotmill.functions.text import split_dropping_trailing
from slotmill.operators.enrich import IP_MAX, IP_MIN, attach_rates, geolocate
from slotmill.sources.logs import distinct_lines

SITE_FIELDS = 6
RENAMED = {
    "user.visit": "visit",
    "user.update": "update",
    "user.heartbeat": "heartbeat",
    "user.quit": "quit",
}
PAY_COMPLETE = "pay.complete"
USER_UPDATE = "user.update"
PAY_VISIT_LEVELS = ("visit", "visitc")
PAY_PLATFORM = "pay_platform"
NO_CHANNEL = "NA"
LINE_COLUMNS = ["file_path", "line_pos", "appid", "batch_date", "slot", "arrived_at"]


def site_fields(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Site rows with their five used fields; other field counts are dropped.
    ``deduplicated`` says the lines already hold no copies."""
    site = raw.where(F.col("log_type") == "site")
    if not deduplicated:
        site = distinct_lines(site)
    f = split_dropping_trailing(F.col("line"), "\t")
    return (
        site.select(*LINE_COLUMNS, f.alias("_f"))
        .where(F.size("_f") == SITE_FIELDS)
        .select(
            *LINE_COLUMNS,
            F.get(F.col("_f"), 1).alias("uid"),
            F.get(F.col("_f"), 2).alias("ref"),
            F.get(F.col("_f"), 3).alias("name"),
            F.get(F.col("_f"), 4).alias("payload"),
            F.get(F.col("_f"), 5).alias("ts"),
        )
    )


def parse_site_lines(raw: DataFrame) -> DataFrame:
    return site_fields(raw)


def name_levels(name: Column) -> Column:
    split = F.slice(split_dropping_trailing(name, "."), 1, 6)
    renamed = F.create_map(*[F.lit(x) for kv in RENAMED.items() for x in kv])
    levels = F.when(name.isin(list(RENAMED)), F.array(F.try_element_at(renamed, name))).otherwise(split)
    pay_visit = (levels[0] == "pay") & F.try_element_at(levels, F.lit(2)).isin(*PAY_VISIT_LEVELS)
    return F.when(F.coalesce(pay_visit, F.lit(False)),
                  F.concat(F.array(F.lit(PAY_PLATFORM)), F.slice(levels, 2, 5))).otherwise(levels)


def map_event_names(site: DataFrame) -> DataFrame:
    """Levels of every site event except payments (left to ``expand_payments``).

    ``user.visit``/``update``/``heartbeat``/``quit`` lose ``user.``; other names
    split on dots into at most six levels; ``pay.visit*`` becomes
    ``pay_platform``; an empty first level rejects the line.
    """
    named = site.where(F.col("name") != PAY_COMPLETE).withColumn("levels", name_levels(F.col("name")))
    return named.where(F.col("levels")[0] != "").withColumn("value", F.lit(0).cast("long"))


def payment_checks(m: Column) -> Column:
    """``struct`` describing a payment payload (``m`` from ``json_object``): validity and the raw texts."""
    keys = ["gross", "gcurrency", "channel", "fee"]
    null_in = F.lit(False)
    for k in keys:
        null_in = null_in | js.is_json_null(js.get(m, k))
    valid = m.isNotNull() & js.has_key(m, "gross") & js.has_key(m, "gcurrency") & ~null_in
    return F.struct(
        valid.alias("valid"),
        js.text_of(js.get(m, "gross")).alias("gross"),
        js.text_of(js.get(m, "gcurrency")).alias("gcurrency"),
        F.when(js.has_key(m, "channel"), js.text_of(js.get(m, "channel"))).otherwise(F.lit(NO_CHANNEL)).alias("channel"),
        js.text_of(js.get(m, "fee")).alias("fee"),
    )


def expand_payments(site: DataFrame, fx: DataFrame) -> DataFrame:
    """``pay.complete`` lines to ``pay.fee.<channel>`` (if the fee is numeric)
    and ``pay.gross.<channel>`` events in US cents.

    A missing gross or currency, a JSON null in any of the four keys, or an
    unparseable payload rejects the line.  An unknown currency or a
    non-numeric gross makes both amounts 0.
    """
    pays = site.where(F.col("name") == PAY_COMPLETE).withColumn("_p", payment_checks(js.json_object(F.col("payload"))))
    pays = pays.where(F.col("_p.valid"))
    pays = attach_rates(pays, fx, F.col("_p.gcurrency"))
    cols = [c for c in site.columns]
    return pays.select(*cols, F.posexplode(payment_rows(F.col("_p"), F.col("_rate"))).alias("pos", "_r")).select(
        *cols, F.col("pos").cast("int"), F.col("_r.levels").alias("levels"), F.col("_r.value").alias("value"))


def payment_rows(p: Column, rate: Column) -> Column:
    """The fee and gross events (``levels``, ``value``) of a payment from ``payment_checks``."""
    gross_ok = p["gross"].try_cast("double").isNotNull() & rate.isNotNull()
    amounts = F.array(*[F.struct(F.lit(kind).alias("kind"), p[kind].alias("amount")) for kind in ("fee", "gross")])
    paid = F.filter(amounts, lambda a: (a["kind"] == "gross") | a["amount"].try_cast("double").isNotNull())
    return F.transform(paid, lambda a: F.struct(
        F.array(F.lit("pay"), a["kind"], p["channel"]).alias("levels"),
        F.when(gross_ok, cents(a["amount"], rate)).otherwise(F.lit(0).cast("long")).alias("value")))


def update_reject(m: Column) -> Column:
    """Why a ``user.update`` payload (``m`` from ``json_object``) rejects its
    line, or null: not an object, a non-string ``ref``, a JSON-null ``geoip``
    or an integer ``geoip`` outside the IPv4 domain."""
    ref_v = js.get(m, "ref")
    geo_v = js.get(m, "geoip")
    has_ref = js.has_key(m, "ref")
    has_geo = js.has_key(m, "geoip")
    geo_int = js.integer_value(geo_v)
    return (
        F.when(m.isNull(), F.lit("update payload is not a JSON object"))
        .when(has_ref & ~js.is_string(ref_v), F.lit("update ref is not a string"))
        .when(has_geo & js.is_json_null(geo_v), F.lit("update geoip is null"))
        .when(has_geo & geo_int.isNotNull() & ~geo_int.between(IP_MIN, IP_MAX),
              F.lit("update geoip outside the IPv4 domain"))
    )


def update_payload(m: Column, refs: Column, geo_ip: Column, country: Column) -> Column:
    """The JSON texts of an update payload's values, with referrer keys and country in place of ``ref`` and an address."""
    as_text = F.transform_values(m, lambda k, v: js.json_text(v))
    base = F.map_filter(as_text, lambda k, v: (k != "ref") & ~F.map_contains_key(refs, k)
                        & ((k != "geoip") | geo_ip.isNull()))
    geo_entry = F.when(
        country.isNotNull(), F.map_from_arrays(F.array(F.lit("geoip")), F.array(js.quoted(country)))
    ).otherwise(F.create_map().cast("map<string,string>"))
    return F.map_concat(base, F.transform_values(refs, lambda k, v: js.quoted(v)), geo_entry)


def rewrite_update_payloads(site: DataFrame, ip_ranges: DataFrame, keep_rejects: bool = False) -> DataFrame:
    """``user.update`` payloads as ``map<string,string>`` of JSON value texts.

    The payload must be an object.  A ``ref`` must be a string and is replaced
    by its referrer keys, which override payload keys of the same name.  An
    integer ``geoip`` in the IPv4 domain becomes the country of its range (or
    is removed when none); outside the domain it rejects the line; any other
    ``geoip`` stays as text.  With ``keep_rejects`` the rejected lines stay,
    with a null payload and a ``reject`` reason.
    """
    upd = site.where(F.col("name") == USER_UPDATE).withColumn("_m", js.json_object(F.col("payload")))
    m = F.col("_m")
    ref_v = js.get(m, "ref")
    geo_v = js.get(m, "geoip")
    has_ref = js.has_key(m, "ref")
    geo_int = js.integer_value(geo_v)
    reject = update_reject(m)
    upd = upd.withColumn("reject", reject).withColumn("_geo_ip", F.when(reject.isNull(), geo_int))
    upd = geolocate(upd, "_geo_ip", ip_ranges, "_country")
    upd = with_referrer(upd, F.when(has_ref, js.text_of(ref_v)), "_refs")
    payload = update_payload(m, F.col("_refs"), F.col("_geo_ip"), F.col("_country"))
    out = upd.withColumn("payload_map", F.when(F.col("reject").isNull(), payload))
    cols = [c for c in site.columns]
    out = out.select(*cols, "payload_map", "reject")
    if not keep_rejects:
        out = out.where(F.col("reject").isNull()).drop("reject")
    return out


def visit_payloads(refs: Column) -> Column:
    """What a visit says of its user: the app's attributes (columns of ``resolve_app_ids``), then the referrer; without empty ones."""
    attrs = F.map_filter(
        F.create_map(F.lit("language"), F.col("language"), F.lit("platform"), F.col("platform"),
                     F.lit("identifier"), F.col("identifier")),
        lambda k, v: v.isNotNull(),
    )
    return F.filter(F.array(attrs, refs), lambda x: F.size(x) > 0)


def derive_visit_updates(events: DataFrame) -> DataFrame:
    """For visit events of resolved apps: an update with the app's non-null
    language, platform and identifier, then one with the parsed referrer.

    ``events`` are ``map_event_names`` rows carrying the resolved app columns.
    """
    visits = events.where(F.col("levels")[0] == "visit")
    visits = with_referrer(visits, F.col("ref"), "_refs")
    ups = visit_payloads(F.col("_refs"))
    cols = [c for c in events.columns if c not in ("levels", "value")]
    return visits.select(*cols, F.posexplode(ups).alias("pos", "props")).withColumn("pos", F.col("pos").cast("int"))

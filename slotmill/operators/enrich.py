"""Lookups stated as joins: app ids to tenants, currencies, IP ranges.

The lookup sides are the fixed, small reference tables (the registry, rates
and IP ranges), so they are broadcast and the big side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotmill.functions import appid as appid_fn
from slotmill.sources.reference import load_registry, registered_projects

IP_MIN = 16_777_216
IP_MAX = 3_758_096_383
IP_BUCKET_BITS = 16


def resolve_app_ids(df: DataFrame, registry: DataFrame, appid_col: str = "appid",
                    trusted_prefixes: list[str] | None = None,
                    language_aliases: dict[str, str] | None = None,
                    platform_aliases: dict[str, str] | None = None,
                    keep_unresolved: bool = False) -> DataFrame:
    """Add ``project, platform, language, identifier`` for each row's app id.

    Rules, first match wins:

    1. a well-formed id with a trusted prefix is parsed without the registry
       and needs an identifier;
    2. a registered id (exact match to the lower-cased registry list; the
       input is not lower-cased) is parsed if well-formed;
    3. an unregistered well-formed id is parsed if its project is registered;
    4. an id equal to a registered project name resolves with null attributes.

    Rows whose app id resolves to nothing are dropped unless
    ``keep_unresolved``.  Language and platform aliases apply last.
    """
    apps = load_registry(registry).groupBy("app_id").agg(F.min("project").alias("_reg_project"))
    projects = registered_projects(registry).select("project")
    by_parsed = projects.select(F.col("project").alias("_pp"), F.lit(True).alias("_pp_known"))
    by_name = projects.select(F.col("project").alias("_np"), F.lit(True).alias("_np_known"))

    a = F.col(appid_col)
    out = appid_fn.with_parts(df, a).withColumn("_wf", appid_fn.well_formed(a))
    out = out.join(apps, a == apps["app_id"], "left").drop("app_id")
    out = out.join(by_parsed, F.col("_app_project") == F.col("_pp"), "left").drop("_pp")
    out = out.join(by_name, a == F.col("_np"), "left").drop("_np")

    trusted = F.lit(False)
    for prefix in trusted_prefixes or []:
        trusted = trusted | a.startswith(prefix)
    has_ident = F.col("_app_identifier").isNotNull()
    rule1 = F.col("_wf") & trusted
    rule2 = F.col("_reg_project").isNotNull() & F.col("_wf")
    rule3 = F.col("_reg_project").isNull() & F.col("_wf") & F.col("_pp_known").isNotNull()
    rule4 = F.col("_np_known").isNotNull()
    how = (
        F.when(rule1, F.when(has_ident, F.lit("parsed")))
        .when(rule2 | rule3, F.lit("parsed"))
        .when(rule4, F.lit("project"))
    )
    out = out.withColumn("_how", how)
    lang = appid_fn.alias(F.col("_app_language"), language_aliases or appid_fn.LANGUAGE_ALIASES)
    plat = appid_fn.alias(F.col("_app_platform"), platform_aliases or {})
    parsed_only = F.col("_how") == "parsed"
    out = out.select(
        *[c for c in df.columns if c not in ("project", "platform", "language", "identifier")],
        F.when(parsed_only, F.col("_app_project")).when(F.col("_how") == "project", a).alias("project"),
        F.when(parsed_only, plat).alias("platform"),
        F.when(parsed_only, lang).alias("language"),
        F.when(parsed_only, F.col("_app_identifier")).alias("identifier"),
        F.col("_how"),
    )
    if not keep_unresolved:
        out = out.where(F.col("_how").isNotNull())
    return out.drop("_how")


def with_project_flags(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the project's ``throttled`` and ``ref_exempt`` flags (False if unknown)."""
    flags = registered_projects(registry).select(
        F.col("project").alias("_fp"), F.col("throttled").alias("_thr"), F.col("ref_exempt").alias("_exempt"))
    out = df.join(flags, df["project"] == flags["_fp"], "left").drop("_fp")
    return (out.withColumn("throttled", F.coalesce("_thr", F.lit(False)))
            .withColumn("ref_exempt", F.coalesce("_exempt", F.lit(False)))
            .drop("_thr", "_exempt"))


def attach_rates(df: DataFrame, fx: DataFrame, currency_col: Column) -> DataFrame:
    """Add ``_rate`` (units per USD) by case-insensitive currency code."""
    rates = (fx.select(F.lower("currency").alias("_cur"), F.col("rate").alias("_rate"))
                        .dropDuplicates(["_cur"]))
    return df.join(rates, F.lower(currency_col) == rates["_cur"], "left").drop("_cur")


def range_buckets(ip_ranges: DataFrame) -> DataFrame:
    """IP ranges keyed by 64 Ki address blocks for an equi-join lookup.

    Each range is listed in every block from its start up to the next range's
    start, so an address finds exactly the range with the greatest start not
    above it; the caller then checks the end.  The table is fixed and small
    (ranges + at most 65,536 blocks), so it is broadcast.
    """
    nxt = F.lead("ip_from").over(Window.orderBy("ip_from"))
    r = ip_ranges.select("ip_from", "ip_to", "country").withColumn("_next", nxt)
    first = F.shiftright("ip_from", IP_BUCKET_BITS)
    last = F.shiftright(F.coalesce(F.col("_next") - 1, F.lit(IP_MAX)), IP_BUCKET_BITS)
    return r.select(
        F.explode(F.sequence(first, F.greatest(first, last))).alias("_bucket"),
        "ip_from", "ip_to", "country", "_next",
    )


def geolocate(df: DataFrame, ip_col: str, ip_ranges: DataFrame, out_col: str = "country") -> DataFrame:
    """Add the country of an integer IP column; gaps and out-of-domain give null."""
    buckets = range_buckets(ip_ranges)
    ip = F.col(ip_col)
    in_domain = ip.between(IP_MIN, IP_MAX)
    left = df.withColumn("_bucket_l", F.when(in_domain, F.shiftright(ip, IP_BUCKET_BITS)))
    cond = (
        (left["_bucket_l"] == buckets["_bucket"])
        & (buckets["ip_from"] <= ip)
        & (buckets["_next"].isNull() | (ip < buckets["_next"]))
    )
    joined = left.join(buckets, cond, "left")
    country = F.when(ip <= F.col("ip_to"), F.col("country"))
    return joined.select(*[left[c] for c in df.columns], country.alias(out_col))


def geolocate_ips(ips: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """``(ip, country, in_domain)`` for a column ``ip`` of distinct addresses."""
    out = geolocate(ips.select("ip"), "ip", ip_ranges)
    return out.select("ip", "country", F.col("ip").between(IP_MIN, IP_MAX).alias("in_domain"))


def select_projects(df: DataFrame, projects: list[str] | None = None, start_at: str | None = None,
                    skip_apps: list[str] | None = None) -> DataFrame:
    """Keep all projects, a list, or those sorting at or after a resume point,
    minus blocked app ids (exact text)."""
    out = df
    if projects is not None:
        out = out.where(F.col("project").isin(list(projects)))
    if start_at is not None:
        out = out.where(F.col("project") >= F.lit(start_at))
    if skip_apps:
        out = out.where(~F.col("appid").isin(list(skip_apps)))
    return out


def discover_apps(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct app ids over all roots and formats with their project, and
    whether the lower-cased id is listed by a non-ignored project."""
    apps = raw.select("appid").distinct()
    resolved = resolve_app_ids(apps, registry, keep_unresolved=True)
    listed = load_registry(registry).select(F.col("app_id").alias("_listed")).distinct()
    out = resolved.join(listed, F.lower(resolved["appid"]) == listed["_listed"], "left")
    return out.select("appid", "project", F.col("_listed").isNotNull().alias("registered"))

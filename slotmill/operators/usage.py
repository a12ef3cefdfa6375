"""What users do over time: sessions, returns, campaigns, and use of the event-name tree.

Every report first combines the facts per user and a coarser key, before anything
is shuffled, so a user or name with a large share of all events stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotmill.functions.time import datetime_number_to_date, floor_div
from slotmill.operators.profiles import REFERRER_PROPS, REGISTER, distinct_profile_rows

USER = ["project", "seq_uid"]
SESSION_GAP_MS = 1_800_000
NO_CAMPAIGN = "none"


def _revenue(event: Column, value: Column) -> Column:
    return F.sum(F.when(event.startswith("pay.gross."), value).otherwise(0))


def user_sessions(facts: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of every user: a pause of more than ``gap_ms`` starts a new one.

    Events of one time span of ``gap_ms`` always share a session, so they are summed up
    first; a user's sorted rows are then as many as the spans it was active in.
    Events without a known time (``ts_ms`` 0) are left out.
    """
    span = floor_div(F.col("ts_ms"), gap_ms)
    spans = facts.where(F.col("ts_ms") != 0).groupBy(*USER, span.alias("span")).agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.count("*").alias("n"),
        _revenue(F.col("event"), F.col("value")).alias("revenue"))
    by_user = Window.partitionBy(*USER).orderBy("span")
    starts = spans.withColumn("starts", F.coalesce(F.col("first") - F.lag("last").over(by_user) > gap_ms, F.lit(True)))
    numbered = starts.withColumn("session", F.sum(F.col("starts").cast("int")).over(by_user))
    return numbered.groupBy(*USER, "session").agg(
        F.min("first").alias("start_ms"), F.max("last").alias("end_ms"), F.sum("n").alias("events"),
        F.sum("revenue").alias("revenue_cents")).drop("session")


def user_retention(profiles: DataFrame, facts: DataFrame) -> DataFrame:
    """For each registration day, how many of its users visit again n days later."""
    registered = distinct_profile_rows(profiles.where(F.col("prop") == REGISTER)).select(
        *USER, datetime_number_to_date(F.col("val_long")).alias("reg_date")).where(F.col("reg_date").isNotNull())
    sizes = registered.groupBy("project", "reg_date").agg(F.count("*").alias("cohort_size"))
    visits = facts.where(F.col("event").startswith("visit.")).select(*USER, "event_date").distinct()
    returned = visits.join(registered, USER).where(F.col("event_date") >= F.col("reg_date"))
    day_no = F.date_diff("event_date", "reg_date")
    counts = returned.groupBy("project", "reg_date", day_no.alias("day_no")).agg(F.count("*").alias("returned"))
    return counts.join(sizes, ["project", "reg_date"]).select(
        "project", "reg_date", "day_no", "cohort_size", "returned", (F.col("returned") / F.col("cohort_size")).alias("rate"))


def campaign_revenue(profiles: DataFrame, facts: DataFrame) -> DataFrame:
    """Users and revenue of each campaign source; a user counts in the row of every referrer property it has."""
    entry = F.when(F.col("prop").isin(*REFERRER_PROPS) & F.col("val_str").rlike(r"\S"), F.struct("prop", F.col("val_str").alias("source")))
    sources = profiles.groupBy(*USER).agg(F.collect_set(entry).alias("sources"))
    name = F.col("event")
    activity = facts.groupBy(*USER).agg(
        F.bool_or(name.startswith("visit.")).alias("visited"), F.bool_or(name.startswith("pay.gross.")).alias("paid"),
        _revenue(name, F.col("value")).alias("revenue"))
    none = F.array(F.struct(F.lit(NO_CAMPAIGN).alias("prop"), F.lit("").alias("source")))
    users = sources.join(activity, USER, "full").withColumn("sources", F.when(F.size("sources") > 0, F.col("sources")).otherwise(none))
    found = users.select("project", "visited", "paid", "revenue", F.inline("sources")).groupBy("project", "prop", "source").agg(
        F.count("*").alias("users"), F.count_if("visited").alias("visitors"), F.count_if("paid").alias("payers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue_cents"))
    return found.withColumn("revenue_per_user", F.col("revenue_cents") / F.col("users"))


def event_tree_report(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Use of every node of the event-name tree, which is any beginning of a name up to a dot.

    In the sorted names of a user, those below a node stand together, so the user counts
    for a node at the first of them: no list of users per node has to be shuffled.
    """
    def dotted(event: Column) -> Column:
        return F.when(event.endswith("."), event).otherwise(F.concat(event, F.lit(".")))

    def nodes(rows: DataFrame) -> DataFrame:
        parts = F.split(F.expr("left(event, char_length(event) - 1)"), r"\.", -1)
        beginnings = F.transform(parts, lambda _, i: F.concat(F.array_join(F.slice(parts, F.lit(1), i + 1), "."), F.lit(".")))
        return rows.select("*", F.posexplode(beginnings).alias("depth", "node")).withColumn("depth", F.col("depth") + 1)

    used = facts.where(F.col("event") != "").withColumn("event", dotted(F.col("event")))
    by_name = used.groupBy("project", "event").agg(F.count("*").alias("events"), F.sum("value").alias("total"), F.max("event_date").alias("last_date"))
    listed = catalog.where(~F.col("deleted") & (F.col("event") != "")).select("project", dotted(F.col("event")).alias("event")).distinct()
    names = by_name.join(listed, ["project", "event"], "full")
    zero = F.lit(0).cast("long")
    report = nodes(names).groupBy("project", "node", "depth").agg(
        F.count("*").alias("names"), F.count_if(F.col("events").isNull()).alias("unused"), F.coalesce(F.sum("events"), zero).alias("events"),
        F.coalesce(F.sum("total"), zero).alias("total"), F.max("last_date").alias("last_date"))
    before = F.lag("event").over(Window.partitionBy(*USER).orderBy("event"))
    by_user = used.select(*USER, "event").distinct().withColumn("before", before)
    first = nodes(by_user).where(F.col("before").isNull() | ~F.col("before").startswith(F.col("node")))
    users = first.groupBy("project", "node").agg(F.count("*").alias("users"))
    return report.join(users, ["project", "node"], "left").select(
        "project", "node", "depth", "names", "unused", "events", F.coalesce("users", zero).alias("users"), "total", "last_date")


def daily_users(facts: DataFrame) -> DataFrame:
    """The users of each event family (the name before its first dot) on each day: enough to count users of any range of dates."""
    return facts.select("project", "event_date", F.substring_index("event", ".", 1).alias("family"), "seq_uid").distinct()


def rolling_users(days: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct users of each family over the periods that end with each day on which it has any (``users_<n>d``).

    ``days`` are rows of ``daily_users``, each once. A user counts from a day on until the
    period is over or the user comes back, so every row adds one and takes one away,
    and running sums give exact counts without listing users again for every day.
    """
    group = ["project", "family"]
    back = F.lead("event_date").over(Window.partitionBy(*group, "seq_uid").orderBy("event_date"))
    rows = days.withColumn("back", back)
    steps = [F.struct(F.col("event_date").alias("day"), *[F.lit(1).alias(f"n{p}") for p in periods], F.lit(True).alias("active"))]
    for p in periods:
        over = F.least(F.date_add("event_date", p), F.col("back"))
        steps.append(F.struct(over.alias("day"), *[F.lit(-1 if q == p else 0).alias(f"n{q}") for q in periods], F.lit(False).alias("active")))
    changes = rows.select(*group, F.inline(F.array(*steps))).groupBy(*group, "day").agg(
        *[F.sum(f"n{p}").alias(f"n{p}") for p in periods], F.bool_or("active").alias("active"))
    so_far = Window.partitionBy(*group).orderBy("day")
    counted = changes.select(*group, "day", "active", *[F.sum(f"n{p}").over(so_far).alias(f"users_{p}d") for p in periods])
    return counted.where("active").select("project", F.col("day").alias("event_date"), "family", *[f"users_{p}d" for p in periods])

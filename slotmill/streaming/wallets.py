"""Coin balances kept across micro-batches with ``applyInPandasWithState``.

State per (project, seq_uid) is ``[opening, bought, promo]``, seeded from the
stored balances on first sight.  A key's rows of one micro-batch may come in
several chunks: they are gathered and sorted by arrival before folding.
There is no timeout: balances live as long as the user.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from slotmill.operators import ledger

BALANCES_SCHEMA = "project string, seq_uid bigint, opening bigint, bought bigint, promo bigint, batch_id bigint"
STATE_SCHEMA = "opening bigint, bought bigint, promo bigint"
OUTPUT_SCHEMA = "project string, seq_uid bigint, opening bigint, bought bigint, promo bigint"
BALANCE_COLUMNS = ["project", "seq_uid", "opening", "bought", "promo"]

SEEDS = ["s_opening", "s_bought", "s_promo"]


def _by_arrival(coin: dict) -> list[tuple]:
    return [(True, 0) if coin[c] is None else (False, coin[c]) for c in ledger.ARRIVAL]


def _update_wallet(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    # Most users have a handful of events, for which lists are many times faster than sorting and folding data frames.
    coins = sorted((coin for chunk in chunks for coin in chunk["coin"]), key=_by_arrival)
    balances = state.get if state.exists else [ledger.as_int(coins[0][c]) for c in SEEDS]
    for coin in coins:
        _, _, *balances = ledger.apply_event(coin["kind"], ledger.as_int(coin["value"]), *balances)
    state.update(tuple(balances))
    yield pd.DataFrame([(*key, *balances)], columns=BALANCE_COLUMNS)


def wallet_stream(facts_stream: DataFrame, stored: DataFrame) -> DataFrame:
    """Streaming balances: one updated row per user touched in a micro-batch.

    ``stored`` is a static ``(project, seq_uid, opening, bought, promo)``
    table joined to the stream (stream-static join) for first-sight seeding.
    """
    coins = ledger.coin_events(facts_stream).select("project", "seq_uid", *ledger.ARRIVAL, "kind")
    seeds = stored.select("project", "seq_uid", F.col("opening").alias("s_opening"),
                          F.col("bought").alias("s_bought"), F.col("promo").alias("s_promo"))
    rows = coins.join(seeds, ["project", "seq_uid"], "left")
    # Spark converts each column of each user on its own, so an event is one column.
    rows = rows.select("project", "seq_uid", F.struct(*ledger.ARRIVAL, "kind", *SEEDS).alias("coin"))
    return rows.groupBy("project", "seq_uid").applyInPandasWithState(
        _update_wallet, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run_wallet_stream(spark: SparkSession, source: str, schema: str, stored: DataFrame, output: str,
                      checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Run the wallet stream over Parquet fact files until all available input
    is processed; every micro-batch appends its balances snapshot under
    ``output`` tagged with the batch id (a restart replays a batch with the
    same id, so readers take the newest snapshot per user)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    query = (wallet_stream(stream, stored).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_balances(spark: SparkSession, output: str) -> DataFrame:
    """The newest balances snapshot row of every user."""
    snaps = spark.read.schema(BALANCES_SCHEMA).parquet(output)
    last = snaps.groupBy("project", "seq_uid").agg(
        F.max_by(F.struct("opening", "bought", "promo"), "batch_id").alias("_b"))
    return last.select("project", "seq_uid", "_b.opening", "_b.bought", "_b.promo")

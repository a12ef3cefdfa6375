"""The slot ingest as a stream over raw log files as they arrive.

Files must appear whole (the file source reads each file once).  Each
micro-batch numbers its lines per file, takes up the ids, balances, catalog and throttled
writes that the batches before it left, and commits its outputs together.  A restart from the
checkpoint repeats at most the unfinished micro-batch; one that was committed
already is skipped.  A slot whose files arrive in several micro-batches keeps the rows of each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.plans.ingest import StoredState, run_batch
from slotmill.sinks.warehouse import Warehouse
from slotmill.sources.logs import SLOT_PATH, _line_positions


def raw_lines_of_batch(batch: DataFrame) -> DataFrame:
    """Raw-line rows of a micro-batch of the text file source."""
    df = _line_positions(batch)
    path = F.regexp_replace(F.col("file_path"), "^file:", "")
    day = F.try_to_date(F.concat_ws("-", *[F.regexp_extract(path, SLOT_PATH, i) for i in (4, 5, 6)]), "yyyy-MM-dd")
    return df.select(
        "file_path", "line_pos",
        F.regexp_extract(path, SLOT_PATH, 3).alias("appid"),
        F.regexp_extract(path, SLOT_PATH, 2).alias("log_type"),
        F.regexp_extract(path, SLOT_PATH, 1).alias("log_root"),
        day.alias("batch_date"),
        F.regexp_extract(path, SLOT_PATH, 7).try_cast("int").alias("slot"),
        "arrived_at", "line",
    )


def _batch_writer(warehouse: Warehouse, state: Callable[[], StoredState], run_type: str, to_raw: Callable[[DataFrame], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        raw = to_raw(batch)
        clock = raw.agg(F.max(F.unix_millis("arrived_at")).alias("m")).first()["m"] or 0
        run_batch(warehouse, f"stream-{batch_id}", raw, state(), int(clock), run_type, source="stream")
    return handle


def run_ingest_table_stream(spark: SparkSession, source: str, schema, warehouse: str, checkpoint: str,
                            state: Callable[[], StoredState], run_type: str = "Normal",
                            files_per_trigger: int | None = None):
    """The same stream over Parquet files of raw-line rows (for lines landed
    as a table rather than as slot files); stops when the input is done."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    handle = _batch_writer(Warehouse(spark, warehouse), state, run_type, lambda b: b)
    return (reader.parquet(source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_ingest_stream(spark: SparkSession, source_glob: str, warehouse: str, checkpoint: str,
                      state: Callable[[], StoredState], run_type: str = "Normal",
                      files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str = "5 minutes"):
    """Start the ingest stream; with ``available_now`` it stops when the
    present files are done, else it triggers every ``processing_time``.
    ``state`` is called per micro-batch, so that changed registries, definitions and
    profiles take effect; it gives the tables from before the first batch."""
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.load(source_glob).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )

    handle = _batch_writer(Warehouse(spark, warehouse), state, run_type,
                           lambda b: raw_lines_of_batch(b.withColumn("_row", F.monotonically_increasing_id())))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()

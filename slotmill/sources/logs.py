"""Raw log lines: reading slot files and daily folders, restoring archives.

A raw line carries where it came from: ``log_root``, ``log_type`` (``site``
or ``store``), ``appid``, ``batch_date`` and ``slot`` are taken from the path
``<root>/<format>/<appid>/yyyy/MM/ea_data_dd/<slot>.log`` and ``line_pos`` is
the 0-based line number within its file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOT_PATH = r"^(.*)/(site|store)/([^/]+)/(\d{4})/(\d{2})/ea_data_(\d{2})/(\d+)\.log$"
LINE_KEY = ["file_path", "line_pos"]


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Redelivered chunks repeat whole rows; a (file_path, line_pos) counts once.

    Copies are equal in every column, so this is a plain ``distinct``: a hash
    aggregate with a map-side partial step, where keeping the first row per
    key would need a sort aggregate over the line text.  Applying it again to
    deduplicated lines is removed by the optimizer.
    """
    return raw.distinct()


def _line_positions(df: DataFrame) -> DataFrame:
    """Number the lines of each file from 0 in file order.

    The text source has no row index, so order by the split start and the
    row's id, which rises within a split, then rank within the file.
    """
    order = Window.partitionBy("file_path").orderBy("_block", "_row")
    return df.withColumn("line_pos", (F.row_number().over(order) - 1).cast("long")).drop("_block", "_row")


def read_slot_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read raw slot files into the raw-line schema.

    ``arrived_at`` is the file's modification time.
    """
    df = spark.read.text(paths)
    df = df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
    df = _line_positions(df)
    path = F.regexp_replace(F.col("file_path"), "^file:", "")
    day = F.try_to_date(
        F.concat_ws("-", *[F.regexp_extract(path, SLOT_PATH, i) for i in (4, 5, 6)]), "yyyy-MM-dd"
    )
    return df.select(
        "file_path",
        "line_pos",
        F.regexp_extract(path, SLOT_PATH, 3).alias("appid"),
        F.regexp_extract(path, SLOT_PATH, 2).alias("log_type"),
        F.regexp_extract(path, SLOT_PATH, 1).alias("log_root"),
        day.alias("batch_date"),
        F.regexp_extract(path, SLOT_PATH, 7).try_cast("int").alias("slot"),
        "arrived_at",
        "line",
    )


def slot_globs(roots: Iterable[str], day: date, slots: Iterable[int] | None = None) -> list[str]:
    """Path globs of both formats of one day, optionally limited to slots."""
    slot_part = "*" if slots is None else "{" + ",".join(str(s) for s in slots) + "}"
    ymd = f"{day:%Y}/{day:%m}/ea_data_{day:%d}"
    return [f"{r.rstrip('/')}/{fmt}/*/{ymd}/{slot_part}.log" for r in roots for fmt in ("site", "store")]


def not_blank(line: Column) -> Column:
    return F.regexp_replace(line, r"\s+$", "") != ""


def scan_slot_logs(raw: DataFrame, batch_date: date | str, slots: Iterable[int],
                   roots: Sequence[str] | None = None) -> DataFrame:
    """Lines of the given date and slots from any (or the listed) roots.

    Repeated rows are one line; lines empty after trailing white space is
    removed are skipped.
    """
    df = raw.where((F.col("batch_date") == F.lit(str(batch_date)).cast("date"))
                   & F.col("slot").isin(list(slots)))
    if roots is not None:
        df = df.where(F.col("log_root").isin(list(roots)))
    df = distinct_lines(df).where(not_blank(F.col("line")))
    return df.select("appid", "log_type", "batch_date", "slot", "log_root", "line_pos", "line",
                     "file_path", "arrived_at")


def scan_daily_logs(raw: DataFrame, batch_date: date | str) -> DataFrame:
    """A day's lines of all apps; a line with a tab is a site line, else store."""
    df = distinct_lines(raw.where(F.col("batch_date") == F.lit(str(batch_date)).cast("date")))
    df = df.where(F.col("line") != "")
    kind = F.when(F.col("line").contains("\t"), F.lit("site")).otherwise(F.lit("store"))
    return df.select("appid", "file_path", "line_pos", "line", kind.alias("kind"),
                     "batch_date", "slot", "arrived_at")


ARCHIVE_NAME = r"^(.+)\.(\d{8})\.(data|store)\.bz2$"


def restore_archives(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """Expand ``appid.yyyyMMdd.{data,store}.bz2`` archives into daily folders.

    The name is parsed from the right since app ids may hold dots; files with
    other names are ignored.  With ``dst`` the lines are written under
    ``dst/appid/yyyy/MM/ea_data_dd/{data,store}/`` (Spark reads bz2 natively
    and splits it across tasks).
    """
    df = spark.read.text(f"{src.rstrip('/')}/*.bz2").select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("name"))
    df = df.where(F.col("name").rlike(ARCHIVE_NAME))
    day = F.to_date(F.regexp_extract("name", ARCHIVE_NAME, 2), "yyyyMMdd")
    out = df.select(
        F.regexp_extract("name", ARCHIVE_NAME, 1).alias("appid"),
        day.alias("day"),
        F.regexp_extract("name", ARCHIVE_NAME, 3).alias("folder"),
        "line",
    )
    if dst is not None:
        layout = out.select(
            "line",
            "appid",
            F.date_format("day", "yyyy").alias("yyyy"),
            F.date_format("day", "MM").alias("MM"),
            F.concat(F.lit("ea_data_"), F.date_format("day", "dd")).alias("dd"),
            "folder",
        )
        # partitionBy writes key=value folder names; the daily reader globs them.
        layout.write.mode("overwrite").partitionBy("appid", "yyyy", "MM", "dd", "folder").text(dst)
        back = spark.read.text(dst)
        day_text = F.concat_ws("-", F.col("yyyy").cast("string"), F.lpad(F.col("MM").cast("string"), 2, "0"),
                               F.regexp_extract(F.col("dd").cast("string"), r"(\d+)$", 1))
        return back.select(F.col("appid").cast("string"), F.to_date(day_text).alias("day"),
                           F.col("folder").cast("string"), F.col("value").alias("line"))
    return out

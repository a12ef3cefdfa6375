"""App id form ``project@platform_language[_identifier]``.

The id is cut at the first two underscores after ``@``.  Its characters are
letters, digits, ``_``, ``.`` and ``-``, starting with a letter or digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APP_ID_FORM = r"^[a-zA-Z0-9][a-zA-Z0-9_.\-]*@[a-zA-Z0-9_.\-]+_[a-zA-Z0-9_.\-]+$"

# Language codes renamed after parsing an app id.
LANGUAGE_ALIASES = {"zh": "cn", "jp": "ja", "us": "en", "vi": "vn"}


def well_formed(appid: Column) -> Column:
    return F.coalesce(appid.rlike(APP_ID_FORM), F.lit(False))


def with_parts(df: DataFrame, appid: Column, prefix: str = "_app") -> DataFrame:
    """Add ``<prefix>_project``, ``_platform``, ``_language``, ``_identifier``
    columns parsed from a well-formed id (each step its own column, so the
    generated code stays small)."""
    p = f"{prefix}_project"
    after, rest = f"{prefix}_after", f"{prefix}_rest"
    out = df.withColumn(p, F.substring_index(appid, "@", 1))
    out = out.withColumn(after, F.substring(appid, F.length(F.col(p)) + 2, 1 << 30))
    out = out.withColumn(f"{prefix}_platform", F.substring_index(F.col(after), "_", 1))
    out = out.withColumn(rest, F.substring(F.col(after), F.length(F.col(f"{prefix}_platform")) + 2, 1 << 30))
    has_second = F.instr(F.col(rest), "_") > 0
    out = out.withColumn(f"{prefix}_language",
                         F.when(has_second, F.substring_index(F.col(rest), "_", 1)).otherwise(F.col(rest)))
    out = out.withColumn(f"{prefix}_identifier", F.when(
        has_second, F.substring(F.col(rest), F.length(F.col(f"{prefix}_language")) + 2, 1 << 30)))
    return out.drop(after, rest)


def alias(col: Column, table: dict[str, str]) -> Column:
    """``col`` with the codes listed in ``table`` renamed."""
    if not table:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)

"""Text helpers with the log formats' splitting and trimming rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a level keeps: ASCII letters, digits and underscore.
LEVEL_CHARS_REGEX = "[^A-Za-z0-9_]"
# Longest tidied store level and longest uid kept.
TIDY_LENGTH = 32
UID_LENGTH = 60
EVENT_LENGTH = 256
MAX_LEVELS = 6


def ctrl_trim(col: Column) -> Column:
    """Trim leading and trailing characters up to U+0020 (spaces, tabs, control)."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def split_dropping_trailing(col: Column, sep: str) -> Column:
    """Split on a single literal character, dropping trailing empty pieces.

    An empty text gives one empty piece, as when nothing is dropped.
    """
    esc = "\\" + sep if sep in ".|*+?()[]{}^$\\" else sep
    return F.split(F.regexp_replace(col, f"(?:{esc})+$", ""), esc, -1)


def tidy_level(col: Column) -> Column:
    """Store level tidying: dots become underscores, cut to 32, then trimmed."""
    return ctrl_trim(F.substring(F.replace(col, F.lit("."), F.lit("_")), 1, TIDY_LENGTH))


def sanitize_level(col: Column) -> Column:
    return F.regexp_replace(col, LEVEL_CHARS_REGEX, "")


def canonical_event(levels: Column) -> Column:
    """Dotted event name from raw levels.

    Each level keeps only ``[A-Za-z0-9_]``; the name stops at the first null or
    empty level, every level is followed by a dot, and the whole is cut to 256.
    """
    # Level by level, since functions on whole arrays run interpreted, which is much slower.
    clean = [F.coalesce(sanitize_level(F.get(levels, i)), F.lit("")) for i in range(MAX_LEVELS)]
    # No level holds a dot any more, so the first two in a row stand before the first empty level.
    joined = F.concat(F.lit("."), F.concat_ws(".", *clean), F.lit(".."))
    name = F.concat(F.substring_index(joined, "..", 1), F.lit("."))
    return F.when(levels.isNotNull(), F.substring(name, 2, EVENT_LENGTH))


def cut_uid(col: Column) -> Column:
    return F.substring(col, 1, UID_LENGTH)


def name_levels(event: Column) -> Column:
    """Levels of a stored dotted name (the trailing dot dropped)."""
    return split_dropping_trailing(event, ".")

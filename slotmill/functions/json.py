"""JSON payload access through the variant type.

Payloads are parsed once into ``map<string,variant>`` so that key presence,
JSON nulls and value types stay visible (a plain string map would hide
whether a value was ``1`` or ``"1"``).  Duplicate keys keep the last value
when ``spark.sql.variant.allowDuplicateKeys`` is on (see ``slotmill.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def json_object(text: Column) -> Column:
    """``map<string,variant>`` of a JSON object text; null if not an object."""
    return F.try_parse_json(text).try_cast("map<string,variant>")


def json_array(value: Column) -> Column:
    """``array<variant>`` of a variant JSON array; null otherwise."""
    return value.try_cast("array<variant>")


def has_key(obj: Column, key: str) -> Column:
    """Whether the object has the key, whatever its value (a JSON null is a variant too, not a null)."""
    return get(obj, key).isNotNull()


def get(obj: Column, key: str) -> Column:
    return F.try_element_at(obj, F.lit(key))


def is_json_null(value: Column) -> Column:
    """True for a JSON ``null`` (a present key whose value is null)."""
    return value.isNotNull() & F.is_variant_null(value)


def text_of(value: Column) -> Column:
    """The text a value prints as: strings unquoted, others as JSON."""
    return value.try_cast("string")


def kind_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(kind_of(value) == "STRING", F.lit(False))


def integer_value(value: Column) -> Column:
    """The value of a JSON integer, or of text holding one; null otherwise."""
    kind, txt = kind_of(value), text_of(value)
    return F.when(kind == "BIGINT", value.try_cast("long")).when((kind == "STRING") & txt.rlike(INTEGER_TEXT), txt.try_cast("long"))


def json_text(value: Column) -> Column:
    """JSON text of a variant; strings keep their quotes."""
    return F.to_json(value)


def quoted(text: Column) -> Column:
    """JSON string literal of a text column."""
    return F.to_json(text.cast("variant"))

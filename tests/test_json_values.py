"""Keys and integers of JSON payloads made up for the tests."""

import pytest
from pyspark.sql import functions as F

from slotmill.functions import json as js


@pytest.mark.parametrize("text, present, number", [
    ('{"k":7}', True, 7), ('{"k":"+7"}', True, 7), ('{"k":-9223372036854775808}', True, -(1 << 63)), ('{"k":9223372036854775808}', True, None),
    ('{"k":1.0}', True, None), ('{"k":"1.0"}', True, None), ('{"k":true}', True, None), ('{"k":[7]}', True, None), ('{"k":null}', True, None),
    ('{"j":7}', False, None), ("{}", False, None), ("[7]", False, None), ("k", False, None), (None, False, None),
])
def test_keys_and_integers(spark, text, present, number):
    row = spark.createDataFrame([(text,)], "t string").select(js.json_object(F.col("t")).alias("o"))
    assert tuple(row.select(js.has_key(F.col("o"), "k"), js.integer_value(js.get(F.col("o"), "k"))).first()) == (present, number)


def test_a_key_is_looked_up_without_a_list_of_all_keys(spark):
    found = spark.range(1).select(js.has_key(js.json_object(F.col("id").cast("string")), "k").alias("found"))
    assert "map_contains_key" not in str(found._jdf.queryExecution().analyzed()).lower()
    assert "map_keys" not in str(found._jdf.queryExecution().optimizedPlan()).lower()

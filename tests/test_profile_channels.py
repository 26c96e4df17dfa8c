"""Running results and channel-clocked windows of streams that are cut, stopped and restarted."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, key_totals, running
from rivulet.tables import load


def test_largest_values_go_on_from_earlier_totals(spark):
    values = [4, None, 9, 9, 1, None, 12, 3, 9]
    rows = spark.createDataFrame(list(enumerate(values)), "seq long, vc int").withColumn("id", F.lit("a"))
    top = [Agg("top", "top", F.col("vc"), n=2), Agg("before", "top", F.col("vc"), n=3, exclusive=True)]
    first, rest = rows.where("seq < 4"), rows.where("seq >= 4")
    state = key_totals(first, ["id"], "seq", top, block_rows=2)
    parts = running(first, ["id"], "seq", top, block_rows=2), running(rest, ["id"], "seq", top, block_rows=2, earlier=state)
    got = {r["seq"]: (r["top"], r["before"]) for part in parts for r in part.collect()}

    def largest(seen, n):
        return sorted((v for v in seen if v is not None), reverse=True)[:n]

    assert got == {i: (largest(values[: i + 1], 2), largest(values[:i], 3)) for i in range(len(values))}

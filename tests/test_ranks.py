"""Positions in a global order, compared with sorting."""

import random

from pyspark.sql import functions as F

from ledgerlens.operators.ranks import numbered


def test_positions_follow_the_order_over_many_ranges(spark):
    r = random.Random(2)
    rows = [(i, r.choice([None, 1, 1, 1, r.randrange(50)])) for i in range(5000)]  # one value holds most rows
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    got = numbered(df, F.col("v").desc_nulls_last(), F.col("id")).orderBy("position").collect()
    want = sorted(rows, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    assert [(g["id"], g["v"]) for g in got] == want
    assert [g["position"] for g in got] == list(range(1, 5001))


def test_no_rows(spark):
    assert numbered(spark.createDataFrame([], "id long"), F.col("id")).collect() == []

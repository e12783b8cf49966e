"""Consecutive numbers over many tasks."""

import random

from pyspark.sql import functions as F

from lexigroup.operators.numbering import number_rows


def test_numbers_follow_the_order(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "b", None]), i, draw.random()) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, i int, x double").repartition(7)
    ranked = {i: n for n, (_, i, _) in enumerate(sorted(rows, key=lambda r: -r[2]), 1)}
    assert {r["i"]: r["n"] for r in number_rows(df, [F.desc("x")], "n").collect()} == ranked
    got = {r["i"]: r["n"] for r in number_rows(df, [F.asc("x")], "n", within=["g"]).collect()}
    for group in ("a", "b", None):
        places = [got[i] for g, i, _ in sorted(rows, key=lambda r: r[2]) if g == group]
        assert places == list(range(1, len(places) + 1))
    assert number_rows(df.limit(0), [F.asc("x")], "n").count() == 0

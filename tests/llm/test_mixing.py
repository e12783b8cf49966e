"""Mixing of sources on small made-up rows."""

import random
from collections import Counter

import pytest

from lexigroup.llm import mixing

ROWS = "doc_id long, source string, text string"


def made_up_rows(sizes):
    """Made up for the test: one document for each (source, number of words)."""
    return [(i, s, " ".join(["w"] * n) if n else None) for i, (s, n) in enumerate(sizes)]


def mixed(spark, rows, weights, **options):
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    return mixing.mix_documents(spark.createDataFrame(rows, ROWS), table, **options).collect()


def wanted_targets(sizes, weights, most=3):
    """Words shared out by weight; a source that is full leaves the rest to the others."""
    total, full = sum(sizes.values()), {}
    while True:
        free = {s: weights[s] for s in sizes if s not in full}
        share = (total - sum(full.values())) / sum(free.values()) if free else 0
        above = {s: most * sizes[s] for s in free if free[s] * share > most * sizes[s]}
        if not above:
            return full | {s: w * share for s, w in free.items()}
        full |= above


def test_sources_reach_their_targets(spark):
    draw = random.Random(1)
    sizes = [(s, int(draw.lognormvariate(4, 1.5)) + 1) for s, n in (("a", 300), ("b", 500), ("c", 40), ("d", 3), (None, 60)) for _ in range(n)]
    sizes += [("b", 0), ("a", 20_000), (None, 9_000)]
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, "d": 5.0, None: 2.0}
    rows = made_up_rows(sizes)
    got = mixed(spark, rows, weights)
    assert sorted(r["doc_id"] for r in got) == list(range(len(rows)))
    total = Counter()
    for s, n in sizes:
        total[s] += n
    want, taken = wanted_targets(total, weights), Counter()
    for r in got:
        assert r["size"] == sizes[r["doc_id"]][1] and r["source_size"] == total[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["taken"]
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(5, 0.002 * target)
    assert sorted(map(tuple, mixed(spark, rows[::-1], weights)), key=str) == sorted(map(tuple, got), key=str)


def test_equal_documents_are_dealt_by_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 50)
    rows = made_up_rows([("a", 7)] * 1000 + [("b", 7)] * 1000)
    got = mixed(spark, rows, {"a": 3.0, "b": 1.0})
    copies = {s: sum(r["copies"] for r in got if r["source"] == s) for s in "ab"}
    assert copies == {"a": 1500, "b": 500}
    assert {r["copies"] for r in got} == {0, 1, 2}


def test_odd_mixes(spark):
    assert mixed(spark, [], {"a": 1.0}) == []
    assert [r["taken"] for r in mixed(spark, made_up_rows([("a", 0), (None, 0)]), {"a": 1.0, None: 1.0})] == [0, 0]
    got = mixed(spark, made_up_rows([("a", 10), ("unweighted", 10)]), {"a": 1.0})
    assert {r["source"]: r["taken"] for r in got} == {"a": 20, "unweighted": 0}
    twice = made_up_rows([("a", 4)]) * 2
    assert [r["taken"] for r in mixed(spark, twice, {"a": 1.0})] == [4, 4]

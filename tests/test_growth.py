"""What is moved between tasks grows with the documents, not with their pairs."""

import math
from collections import Counter

import pytest

from lexigroup.operators import collocation, keywords, segments, similarity


def test_documents_of_one_author_are_compared_in_tiles(spark):
    texts = {"a": "x y", "b": "y z", "c": "x y", "d": "", "e": "q"}
    docs = spark.createDataFrame(
        [*((d, "c1", "Ash Vale") for d in texts), ("f", "c2", "Ash Vale"), ("g", "c1", "Confidential"), ("h", "c1", "Confidential")],
        "doc_id string, collection string, author_normalised string",
    )
    weight = {"x": 1.0, "y": 2.0, "z": 0.5, "q": 0.0}
    weights = spark.createDataFrame([(d, f, weight[f]) for d, t in texts.items() for f in t.split()], "doc_id string, feature string, weight double")
    for tile, most in ((2, 15), (128, 5)):
        blocks = similarity.same_author_blocks(docs, tile)
        assert blocks.count() == most  # Each of the 5 documents once for each tile.
        rows = similarity.compare_documents(blocks, weights).collect()
        got = {(r["left_doc"], r["right_doc"]): (r["jaccard"], r["cosine"]) for r in rows}
        assert len(rows) == len(got) == 20
        for (left, right), (jaccard, cosine) in got.items():
            one, two = set(texts[left].split()), set(texts[right].split())
            norm = math.sqrt(sum(weight[f] ** 2 for f in one) * sum(weight[f] ** 2 for f in two))
            assert jaccard == (pytest.approx(len(one & two) / len(one | two)) if one | two else None)
            assert cosine == (pytest.approx(sum(weight[f] ** 2 for f in one & two) / norm) if norm else None)


def test_features_are_counted_without_moving_whole_documents(spark, capsys):
    texts = {"short": "b a b".split(), "long": [f"w{i % 7}" for i in range(40)], "none": []}
    tokens = spark.createDataFrame([*texts.items()], "doc_id string, tokens array<string>")
    segs = segments.segment(tokens, size=16, halo=3)
    counts = segments.feature_counts(segs)
    assert {(r["doc_id"], r["feature"]): r["n"] for r in counts.collect()} == {(d, f): n for d, t in texts.items() for f, n in Counter(t).items()}
    counts.explain()
    whole, several = capsys.readouterr().out.split("Union")[1].split("HashAggregate", 1)
    assert "Exchange" not in whole and "Exchange" in several


def test_window_counts_are_summed_before_they_are_moved(spark):
    texts = {f"d{i}": ["fair", "water", "x", "y", "z"] for i in range(50)} | {"long": ["x", "fair", "water"] * 10}
    tokens = spark.createDataFrame([(d, "g", t) for d, t in texts.items()], "doc_id string, label string, tokens array<string>").coalesce(1)
    segs = segments.segment(tokens, ("doc_id", "label"), size=16, halo=3)
    targets = spark.createDataFrame([("g", "fair", ["fair"])], "label string, target string, words array<string>")
    count = lambda hits, by_document: {
        r["feature"]: r["n"] for r in collocation.window_features(segs, targets, "label", 1, hits, by_document).collect()
    }
    assert count(False, False) == {None: 60, "water": 60, "x": 10}
    assert count(True, True) == {"fair": 51, "water": 51, "x": 1}
    # One row for each feature of the 50 short documents, not for each document.
    short = collocation._count_windows(
        segs.where("doc_id != 'long'").withColumnRenamed("label", "grp").toArrow().combine_chunks().to_batches()[0], "g", [("fair", ["fair"])], 1, True, True
    )
    assert sum(batch.num_rows for batch in short) == 2


def test_pairs_of_neighbours_are_counted_before_they_are_moved(spark):
    texts = [["b", "a", "c", "a"]] * 30 + [["a", "a", "b"] * 9, []]
    tokens = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "doc_id string, tokens array<string>").coalesce(1)
    segs = segments.segment(tokens, size=8, halo=3)
    pairs = Counter(p for t in texts for i in range(len(t)) for j in range(i + 1, min(i + 3, len(t))) for p in ((t[i], t[j]), (t[j], t[i])))
    for probes in (None, ["c"]):
        got = {(r["feature"], r["neighbour"]): r["n"] for r in collocation.window_pairs(segs, 2, probes).collect()}
        assert got == {p: n for p, n in pairs.items() if probes is None or "c" in p}
    # One row for each pair of the 30 equal documents, not for each place.
    batch = segs.limit(30).toArrow().combine_chunks().to_batches()[0]
    counted = collocation._count_pairs(batch, 2, None).to_pylist()
    assert [(r["feature"], r["neighbour"], r["n"]) for r in counted] == [("a", "a", 30), ("a", "b", 30), ("a", "c", 60), ("b", "c", 30)]


def test_documents_are_summed_before_keywords_are_split_by_variable(spark, capsys):
    rows = [("d1", "x", "c1", "w", 2), ("d2", "x", "c2", "w", 3), ("d3", "y", "c2", "w", 1), ("d3", "y", "c2", "rare", 9)]
    counts = spark.createDataFrame(rows, "doc_id string, label string, collection string, feature string, n long")
    weights = keywords.weights_by_variable(counts, ("label", "collection"), 2)
    assert {(r["variable"], r["weighting"], r["grp"], r["feature"]): r["a"] for r in weights.collect()} == {
        (v, w, g, "w"): a
        for v, g, presence, n in (("label", "x", 2, 5), ("label", "y", 1, 1), ("collection", "c1", 1, 2), ("collection", "c2", 2, 4))
        for w, a in (("presence", presence), ("count", n))
    }
    weights.explain()
    assert "Join" not in capsys.readouterr().out


def test_probes_of_a_document_are_one_row(spark, capsys):
    counts = spark.createDataFrame(
        [("a", "fair", 2), ("a", "just", 1), ("a", "w", 3), ("b", "just", 4), ("b", "w", 1), ("b", "v", 2), ("c", "w", 9)], "doc_id string, feature string, n long"
    )
    found = collocation.document_cooccurrence(counts, ["fair", "just", "unused"], 5)
    found.explain()
    joined = capsys.readouterr().out.split("Join", 1)[1]
    assert joined.count("HashAggregate") == 2  # The probes are summed by document before the join.
    assert {tuple(r) for r in found.collect()} == {("fair", 1, "w", 6), ("just", 1, "v", 8), ("just", 2, "w", 7)}

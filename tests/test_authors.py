"""Authors followed across inquiries, against plain Python over the same tables."""

import re
from collections import Counter, defaultdict

import pytest

from lexigroup.operators import authors
from lexigroup.plans import authors as jobs
from lexigroup.plans import corpus
from lexigroup.schemas import FALLBACK_LABEL, LABEL_COLUMNS
from lexigroup.sources.tables import read_table

SHEET = "submitter string, submitter_canonical string, row int"
DOCUMENTS = "collection string, id string, author_normalised string"


def fold(name):
    return re.sub(r"\s+", " ", name or "").strip().lower()


def test_names_carry_on(spark):
    """Made-up names: A is B and B is C; rows that name nobody join no authors."""
    sheet = [
        ("Dr Ann  Lee", "A. Lee", 1), ("A. LEE", "Ann M. Lee ", 2), ("a. lee", "Ann M. Lee", 3), ("a. lee", "Ann M. Lee", 3), ("Bo", None, 4), ("Bo", " ", 5),
        ("Name withheld", "Ann M. Lee", 6), ("Confidential", "Bo", 7), ("Cy", "confidential", 8),
        *((f"n{i}", f"n{i + 1}", 10 + i) for i in range(40)),
    ]
    docs = [("x", "1", "Ann Lee"), ("y", "1", "ann m. lee"), ("x", "2", "Bo"), ("x", "3", "bo"), ("x", "4", "Name withheld"), ("x", "5", ""), ("x", "6", "n0"), ("y", "6", "N40"), ("x", "7", "Cy")]
    got = authors.canonical_authors(spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(sheet, SHEET)).collect()
    assert {(r["collection"], r["id"]): tuple(r[3:]) for r in got} == {
        ("x", "1"): ("Ann M. Lee", 2, 2), ("y", "1"): ("Ann M. Lee", 2, 2), ("x", "2"): ("Bo", 2, 1), ("x", "3"): ("Bo", 2, 1),
        ("x", "4"): (None, None, None), ("x", "5"): (None, None, None), ("x", "6"): ("n1", 2, 2), ("y", "6"): ("n1", 2, 2), ("x", "7"): ("Cy", 1, 1),
    }


def test_authors_without_a_sheet(spark):
    docs = spark.createDataFrame([("x", "1", "Bo")], DOCUMENTS)
    got = authors.canonical_authors(docs, spark.createDataFrame([], SHEET)).collect()
    assert [tuple(r) for r in got] == [("x", "1", "Bo", "Bo", 1, 1)]


@pytest.mark.parametrize("root", ["data_root", "odd_root"])
def test_every_document_has_its_author(spark, root, request):
    root = request.getfixturevalue(root)
    rows = jobs.canonical_authors(spark, root).collect()
    keys = {(r["collection"], r["id"]) for r in rows}
    assert len(keys) == len(rows) and keys == {tuple(r) for r in corpus.documents(spark, root).select("collection", "id").collect()}
    names = defaultdict(set)
    for r in rows:
        names[fold(r["author_normalised"])].add(r["submitter_canonical"])
    assert all(len(n) == 1 for n in names.values())
    sizes = Counter(r["submitter_canonical"] for r in rows)
    assert all(r["n_documents"] <= sizes[r["submitter_canonical"]] for r in rows if r["submitter_canonical"])


@pytest.mark.parametrize("root", ["data_root", "odd_root"])
def test_labels_follow_authors(spark, root, request):
    root = request.getfixturevalue(root)
    labels = {(r["collection"], r["submission_id"]): r["label"] for r in corpus.accepted_labels(spark, root).collect() if r["priority"] == 1 and r["label"] != FALLBACK_LABEL}
    docs = {(r["collection"], r["id"]): r["author_normalised"] for r in corpus.documents(spark, root).select("collection", "id", "author_normalised").collect()}
    evidence = defaultdict(Counter)
    for key, author in docs.items():
        if key in labels and author not in ("Name withheld", "Confidential", ""):
            evidence[author][labels[key]] += 1
    expected = {}
    for key, author in docs.items():
        if key not in labels:
            seen = evidence.get(author, Counter())
            best = min(seen, key=lambda name: (-seen[name], LABEL_COLUMNS.index(name)), default=None)
            expected[key] = (author, best, seen[best], sum(seen.values()))
    got = {(r["collection"], r["id"]): tuple(r[2:]) for r in jobs.suggest_labels(spark, root).collect()}
    assert got == expected and any(v[1] for v in got.values())


def test_ties_between_labels(spark):
    docs = spark.createDataFrame([("x", str(i), "Bo") for i in range(4)], DOCUMENTS)
    accepted = [("x", "0", "research", 1), ("x", "1", "regional", 1), ("x", "1", "research", 2), ("x", "2", FALLBACK_LABEL, 1)]
    got = authors.suggest_labels(docs, spark.createDataFrame(accepted, "collection string, submission_id string, label string, priority int")).collect()
    assert sorted(tuple(r[1:]) for r in got) == [("2", "Bo", "regional", 1, 2), ("3", "Bo", "regional", 1, 2)]

"""Stored corpus tables: whole versions, emptied collections, stopped runs, labels and corrections."""

import pytest

from lexigroup.operators import prepare
from lexigroup.plans import corpus, shared, speeches
from lexigroup.sources.tables import read_table

ROWS = "collection string, id string, n int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_labels_reach_the_documents_and_speeches_stay(spark, small_root):
    built = rows(corpus.build_corpus(spark, small_root))
    said = rows(speeches.speech_corpus(spark, small_root))
    labels = {(r["collection"], r["id"]): r for r in corpus.refresh_labels(spark, small_root).collect()}
    tables = corpus.corpus_tables(spark, small_root)
    stored = tables.read("documents").collect()
    assert len(stored) == len(built) + len(said) and len(labels) == len(built)
    for r in tables.read("documents", writer=corpus.WRITER).collect():
        assert all(r[c] == labels[r["collection"], r["id"]][c] for c in corpus.ALL_LABELS)
    spoken = tables.read("documents", writer=speeches.WRITER)
    assert {(r["id"], r["electedrep"]) for r in spoken.collect()} == {(r[1], 1) for r in said}
    assert any(r["environmental"] for r in stored)
    version = tables.version
    corpus.refresh_labels(spark, small_root)
    assert tables.version == version  # nothing changed, so nothing was written
    assert rows(corpus.build_corpus(spark, small_root)) == built
    assert spoken.count() == len(said)


def test_changes_after_corrections(spark, data_root):
    """Against documents built anew from all corrected manifest rows."""
    manifest, blocks, catalogue, overrides = (
        read_table(spark, data_root, t) for t in ("manifest_rows", "page_blocks", "inquiry_catalogue", "manifest_overrides")
    )
    new = {(r["collection"], r["id"]): (r["submission_url"], r["format"]) for r in overrides.collect()}
    fixed = [
        r.asDict() | {c: v for c, v in zip(("submission_url", "format"), new.get((r["collection"], r["id"]), (None, None))) if v is not None}
        for r in manifest.collect()
    ]
    corrected = spark.createDataFrame([tuple(r[c] for c in manifest.columns) for r in fixed], manifest.schema)
    before, after = (
        {(r["collection"], r["id"]): r for r in prepare.build_documents(m, blocks, catalogue)["documents"].collect()} for m in (manifest, corrected)
    )
    want = {}
    for key in before.keys() | after.keys():
        a, b = before.get(key), after.get(key)
        differ = [c for c in ("url", "format", "text") if a and b and a[c] != b[c]]
        if not a or not b or differ:
            change = "changed" if a and b else "removed" if a else "added"
            want[key] = (change, differ, len(a["text"]) if a else None, len(b["text"]) if b else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in corpus.corpus_changes(spark, data_root).collect()}
    assert want and got == want


def test_changed_input_is_read_again(spark, tmp_path):
    """A table kept for later jobs follows its input, also in a folder that only Spark can list."""
    for root in (str(tmp_path / "plain"), (tmp_path / "uri").as_uri()):
        found = []
        for n in (2, 5):
            spark.range(n).write.mode("append").parquet(f"{root}/numbers{n}.parquet")
            for _ in range(2):
                build = lambda: spark.read.option("recursiveFileLookup", True).parquet(root)
                found.append(shared.materialized(spark, root, "numbers", build).count())
        assert found == [2, 2, 7, 7]

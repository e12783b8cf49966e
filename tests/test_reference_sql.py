"""Each job against its reference SQL, run in DuckDB over the same tables."""

import pytest

import oracle
from lexigroup.plans import (
    collocation,
    corpus,
    keywords,
    posts,
    publishing,
    similarity,
)

# Dirty inputs (nulls, repeated rows and keys) for the jobs that clean them.
DIRTY = {
    "build_corpus", "import_labels", "labels_to_long", "labelled_corpus", "filter_pages",
    "strip_boilerplate", "dedupe_images", "match_posts", "validate_corpus", "post_counts", "top_keywords",
    "publish_keywords",
}


# Jobs whose result may rightly be empty on the test tables.
MAY_BE_EMPTY = {"pending_fetches"}


def _check(spark, root, job, sql, name):
    df = job(spark, root)
    cols = df.columns
    got = oracle.rows_of_df(df, cols)
    want = oracle.rows_of_sql(oracle.connect(root), sql, cols)
    assert got or name in MAY_BE_EMPTY, "the job returned no rows"
    assert oracle.same(got, want), oracle.difference(got, want)


def test_approximate_monthly_counts_are_within_bounds(spark, data_root):
    exact = {(r["year"], r["month"]): r for r in posts.post_counts(spark, data_root).where("grain = 'month'").collect()}
    approx = posts.approx_post_counts(spark, data_root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["year"], r["month"])]
        for m in ("total", "num_rt", "num_not_rt"):
            assert r[m] == e[m]
        for m in ("num_unique", "num_unique_users"):
            bound = 2 if e[m] < 100 else 0.02 * e[m]
            assert abs(r[m] - e[m]) <= bound


def test_label_sheet_is_sorted_by_normalised_author(spark, data_root):
    rows = corpus.export_label_sheet(spark, data_root).collect()
    keys = [(r["submitter_normalised"], r["collection"], r["submission_id"]) for r in rows]
    assert keys == sorted(keys)


def test_collocates_by_collection_counts_add_up(spark, data_root):
    from pyspark.sql import functions as F

    from lexigroup.plans import shared

    out = collocation.collocates_by_collection(spark, data_root).collect()
    totals = {
        (r["collection"], r["feature"]): r["n"]
        for r in shared.term_counts(spark, data_root).groupBy("collection", "feature").agg(F.sum("n").alias("n")).collect()
    }
    assert out
    for r in out:
        assert r["feature"] != r["keyword"]
        assert r["n_inside"] > 2
        assert r["n_inside"] + r["n_outside"] == totals[(r["collection"], r["feature"])]


def test_group_similarity_laws(spark, data_root):
    rows = similarity.group_similarity(spark, data_root).collect()
    cos = {(r["left_group"], r["right_group"]): r["cosine"] for r in rows}
    groups = {g for g, _ in cos}
    assert len(cos) == len(groups) ** 2
    for (a, b), c in cos.items():
        assert c is None or -1e-9 <= c <= 1 + 1e-9
        assert c == cos[(b, a)] or abs(c - cos[(b, a)]) < 1e-12
    assert all(abs(cos[(g, g)] - 1) < 1e-9 for g in groups if cos[(g, g)] is not None)
    order = {r["left_group"]: r["left_order"] for r in rows}
    assert sorted(order.values()) == list(range(1, len(groups) + 1))
    assert all(order[r["right_group"]] == r["right_order"] for r in rows)


def test_keywords_to_print_have_a_column_for_each_group(spark, data_root):
    long = publishing.publish_keywords(spark, data_root).where("result = 'keywords'").collect()
    wide = {(label, r["rank"]): r[label] for r in publishing.printed_keywords(spark, data_root).collect() for label in r.asDict() if label != "rank"}
    assert {k: v for k, v in wide.items() if v is not None} == {(r["label"], r["rank"]): r["feature"] for r in long}


def test_stop_words_and_short_tokens_leave_the_tokens(spark, data_root):
    every = {r["doc_id"]: r["tokens"] for r in keywords.tokenize_corpus(spark, data_root, min_nchar=1).collect()}
    for r in keywords.tokenize_corpus(spark, data_root, stopwords=["The", "water"], min_nchar=4).collect():
        assert r["tokens"] == [t for t in every[r["doc_id"]] if len(t) >= 4 and t.lower() not in ("the", "water")]

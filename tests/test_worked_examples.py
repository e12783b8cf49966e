"""Worked examples: small inputs built here, with results stated by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lexigroup.functions.stats import chi2_signed
from lexigroup.functions.text import date_from_url, normalise_author
from lexigroup.functions.tokens import statistics_tokens
from lexigroup.operators import labels, posts, similarity, terms


def test_statistics_tokens_keep_numbers_and_abbreviations(spark):
    df = spark.createDataFrame([("Lake-side's 2,750 GL, e.g. 450GL isn't fair! $5",)], "text string")
    got = df.select(statistics_tokens("text").alias("t")).first()["t"]
    assert got == ["Lake", "side's", "2,750", "GL", "e.g", "450GL", "isn't", "fair"]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("  Mr and Mrs Ash Vale ", "Ash Vale"),
        ("Professorial Board", "ial Board"),
        ("Hon Dr Ash", "Dr Ash"),
        ("DR Ash", "DR Ash"),
        (" Ms Kim ", "Ms Kim"),
        ("Name withheld", "Name withheld"),
    ],
)
def test_normalise_author(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(normalise_author("s").alias("n")).first()["n"] == want


@pytest.mark.parametrize("cells,want", [((2, 0, 3, 4), 0.39375), ((30, 10, 70, 90), 12.5), ((0, 0, 5, 5), None)])
def test_signed_chi2(spark, cells, want):
    df = spark.createDataFrame([cells], "a long, b long, c long, d long")
    got = df.select(chi2_signed("a", "b", "c", "d").alias("x")).first()["x"]
    assert (got is None and want is None) or got == pytest.approx(want)


def test_chi2_sign_flips_with_the_groups(spark):
    df = spark.createDataFrame([(30, 10, 70, 90)], "a long, b long, c long, d long")
    row = df.select(chi2_signed("a", "b", "c", "d").alias("x"), chi2_signed("b", "a", "d", "c").alias("y")).first()
    assert row["x"] == pytest.approx(-row["y"])


def test_tfidf_example(spark):
    # 'fair' twice in a four-token document, used in two of five documents.
    counts = spark.createDataFrame(
        [("d1", "fair", 2), ("d1", "water", 2), ("d2", "fair", 1), ("d3", "x", 1), ("d4", "y", 1), ("d5", "z", 1)],
        "doc_id string, feature string, n long",
    )
    w = terms.tfidf_weights(counts, 5).where("doc_id = 'd1' AND feature = 'fair'").first()["weight"]
    assert w == pytest.approx(0.5 * math.log10(2.5))
    assert round(w, 6) == 0.198970


def test_labels_to_long_examples(spark):
    cols = ", ".join(f"{c} int" for c in labels.LABEL_COLUMNS)
    blank = [None] * 9
    regional_government = list(blank)
    regional_government[1] = 1
    regional_government[6] = 1
    research_four = list(blank)
    research_four[3] = 4
    sheet = spark.createDataFrame(
        [("c", "1", *regional_government), ("c", "2", *research_four), ("c", "3", *blank)],
        f"collection string, submission_id string, {cols}",
    )
    got = {(r["submission_id"], r["label"], r["status"]) for r in labels.labels_to_long(sheet).collect()}
    assert got == {
        ("1", "regional", "accepted"),
        ("1", "government", "repeated_priority"),
        ("2", "research", "out_of_range"),
        ("3", "notcategorisable", "accepted"),
    }


def test_post_counts_worked_example(spark):
    # An original in October and its reposts in October and on 1 November, Sydney time.
    utc = dt.timezone.utc
    rows = [
        (1, 10, dt.datetime(2019, 10, 10, 0, 0, tzinfo=utc), "basin plan", None, dt.datetime(2019, 10, 10, 1, tzinfo=utc)),
        (2, 11, dt.datetime(2019, 10, 20, 0, 0, tzinfo=utc), "RT basin plan", 1, dt.datetime(2019, 10, 20, 1, tzinfo=utc)),
        (3, 12, dt.datetime(2019, 10, 31, 14, 0, tzinfo=utc), "RT basin plan", 1, dt.datetime(2019, 11, 1, 1, tzinfo=utc)),
        (3, 12, dt.datetime(2019, 10, 31, 14, 0, tzinfo=utc), "RT basin plan", 1, dt.datetime(2019, 12, 1, 1, tzinfo=utc)),
    ]
    df = spark.createDataFrame(rows, "post_id long, user_id long, ts timestamp, text string, repost_of long, received_at timestamp")
    out = {(r["grain"], r["year"], r["month"]): r for r in posts.post_counts(posts.match_posts(df)).collect()}
    assert out[("month", 2019, 10)]["num_unique"] == 1
    assert out[("month", 2019, 11)]["num_unique"] == 1
    assert out[("month", 2019, 11)]["total"] == 1
    assert out[("year", 2019, None)]["num_unique"] == 1
    assert out[("all", None, None)]["total"] == 3
    assert out[("all", None, None)]["num_rt"] == 2


def test_jensen_shannon_examples(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([1.0, 0.0], [0.5, 0.5])], "p array<double>, q array<double>")
    got = [r["j"] for r in df.select(similarity.jensen_shannon(F.col("p"), F.col("q")).alias("j")).collect()]
    assert got[0] == pytest.approx(1.0)
    assert round(got[1], 6) == 0.311278


def test_date_from_url(spark):
    df = spark.createDataFrame([("https://news.example.gov/2019/mar/7/story",), ("https://x.example.gov/a",)], "u string")
    got = [r["d"] for r in df.select(date_from_url("u").alias("d")).collect()]
    assert got == [dt.date(2019, 3, 7), None]


def test_complete_linkage_cut():
    import numpy as np

    keys = ["a", "b", "c", "d"]
    dist = np.array([[0, 0.1, 0.9, 0.8], [0.1, 0, 0.85, 0.95], [0.9, 0.85, 0, 0.2], [0.8, 0.95, 0.2, 0]])
    order, history = similarity.complete_linkage(keys, dist)
    assert sorted(order) == keys
    assert similarity.cut_tree(4, history, 2) == [1, 1, 2, 2]


def test_order_by_levels(spark):
    from lexigroup.operators.terms import order_by_levels

    df = spark.createDataFrame([("b", 1), ("z", 2), ("a", 3), ("c", 4)], "g string, v int")
    got = [r["g"] for r in order_by_levels(df, "g", ["c", "a", "b"], "v").collect()]
    assert got == ["c", "a", "b", "z"]


def test_read_text_files_whole(spark, tmp_path):
    from lexigroup.sources.files import read_text_files

    # Made-up submission texts with line breaks and a form feed.
    (tmp_path / "a.txt").write_text("first line\nsecond line\n")
    (tmp_path / "b.txt").write_text("page one\fpage two")
    got = {r["path"].rsplit("/", 1)[-1]: r["text"] for r in read_text_files(spark, str(tmp_path)).collect()}
    assert got == {"a.txt": "first line\nsecond line\n", "b.txt": "page one\fpage two"}


def test_clean_text_steps(spark):
    from lexigroup.functions.text import clean_text

    # Made-up text with a curly apostrophe, a line break, a zero-width space and punctuation.
    df = spark.createDataFrame([("  Don’t\nstop​ the  Flow! ",)], "t string")
    row = df.select(
        clean_text("t").alias("quotes"),
        clean_text("t", printable=True, lower=True, punct=True, squish=True).alias("all"),
    ).first()
    assert row["quotes"] == "  Don't\nstop​ the  Flow! "
    assert row["all"] == "dont stop the flow"

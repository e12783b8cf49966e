"""Operators without reference SQL, checked against plain Python on small inputs
built here (including empty and one-token documents)."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from lexigroup.operators import collocation, segments

WORDS = ["water", "fair", "river", "plan", "basin", "town", "farm", "flow", "just", "the"]


def _corpus(seed=7, n_docs=40):
    rng = random.Random(seed)
    docs = []
    for i in range(n_docs):
        length = rng.choice([0, 1, 3, 30, 80])
        docs.append((f"d{i:02d}", rng.choice(["g1", "g2", "g3"]), [rng.choice(WORDS) for _ in range(length)]))
    return docs


def _chi2(a, b, c, d):
    a, b, c, d = map(float, (a, b, c, d))
    n = a + b + c + d
    det = a * d - b * c
    denom = (a + b) * (c + d) * (a + c) * (b + d)
    if denom <= 0:
        return None
    min_exp = min((a + b) * (a + c), (a + b) * (b + d), (c + d) * (a + c), (c + d) * (b + d)) / n
    y = n / 2 if (min_exp < 5 and abs(det) >= n / 2) else 0.0
    return math.copysign(1, det) * n * (abs(det) - y) ** 2 / denom if det else 0.0


def brute_collocates(docs, targets, window, k, min_count):
    out = {}
    for group, target, words in targets:
        inside, outside, hits = Counter(), Counter(), 0
        group_docs = [f for _, g, f in docs if g == group]
        for feats in group_docs:
            hit = [i for i, x in enumerate(feats) if x in words]
            hits += len(hit)
            win = set()
            for h in hit:
                win.update(range(max(0, h - window), min(len(feats), h + window + 1)))
            win -= set(hit)
            for i, x in enumerate(feats):
                if i in win:
                    inside[x] += 1
                elif i not in hit:
                    outside[x] += 1
        tin, tout = sum(inside.values()), sum(outside.values())
        scored = []
        for f, a in inside.items():
            if a > min_count:
                b = outside[f]
                scored.append((f, _chi2(a, b, tin - a, tout - b), a, b))
        scored.sort(key=lambda r: (-(r[1] if r[1] is not None else -1e300), r[0]))
        for f, chi2, a, b in scored[:k]:
            out[(group, target, f)] = (chi2, a, b)
    return out


@pytest.mark.parametrize("size", [5, 7, 4096])
def test_collocates_match_brute_force(spark, size):
    docs = _corpus()
    df = spark.createDataFrame(docs, "doc_id string, label string, features array<string>")
    segs = segments.segment(df, keys=("doc_id", "label"), tokens_col="features", size=size, halo=4)
    targets = [(g, w, [w]) for g in ("g1", "g2", "g3") for w in ("water", "fair")]
    tdf = spark.createDataFrame(targets, "label string, target string, words array<string>")
    got = {
        (r["label"], r["target"], r["feature"]): (r["chi2"], r["n_inside"], r["n_outside"])
        for r in collocation.collocates(segs, tdf, "label", 3, 5, 2).collect()
    }
    want = brute_collocates(docs, targets, 3, 5, 2)
    assert set(got) == set(want)
    for key, (chi2, a, b) in want.items():
        assert got[key][1:] == (a, b)
        assert got[key][0] == pytest.approx(chi2)


@pytest.mark.parametrize("size", [3, 9, 4096])
def test_window_pairs_match_brute_force(spark, size):
    docs = _corpus(seed=3, n_docs=15)
    df = spark.createDataFrame([(d, f) for d, _, f in docs], "doc_id string, tokens array<string>")
    segs = segments.segment(df, size=size, halo=6)
    got = {(r["feature"], r["neighbour"]): r["n"] for r in collocation.window_pairs(segs, 4).collect()}
    want = Counter()
    for _, _, t in docs:
        for i in range(len(t)):
            for j in range(i + 1, min(len(t), i + 5)):
                want[(t[i], t[j])] += 1
                want[(t[j], t[i])] += 1
    assert got == dict(want)


def _theta(spark, n=60, k=4, seed=1):
    rng = np.random.default_rng(seed)
    mix = rng.dirichlet(np.ones(k), size=n)
    mix[5] = mix[6]  # a repeated vector
    rows = [(f"d{i:03d}", t, float(mix[i, t])) for i in range(n) for t in range(k)]
    return spark.createDataFrame(rows, "doc_id string, topic int, value double"), mix


@pytest.mark.parametrize("size,halo", [(4, 2), (7, 3), (4096, 64)])
def test_segments_from_pages_equal_segments_of_documents(spark, size, halo):
    rng = random.Random(5)
    pages = []
    for d in range(12):
        for p in range(rng.choice([1, 2, 5])):
            pages.append((f"d{d}", p, [f"w{rng.randint(0, 9)}" for _ in range(rng.choice([0, 1, 3, 9]))]))
    pdf = spark.createDataFrame(pages, "doc_id string, page int, tokens array<string>")
    got = sorted(map(tuple, segments.segments_from_pages(pdf, size=size, halo=halo).collect()))
    docs = {}
    for d, p, t in sorted(pages):
        docs.setdefault(d, []).extend(t)
    ddf = spark.createDataFrame([(d, t) for d, t in docs.items() if t], "doc_id string, tokens array<string>")
    want = sorted(map(tuple, segments.segment(ddf, size=size, halo=halo).collect()))
    assert got == want


def test_extract_blocks_decodes_text_and_reports_bad_files(spark):
    from lexigroup.sources.files import extract_blocks

    # Made-up stored files: a two-page text, bytes that are not UTF-8, and a PDF with no decoder.
    files = spark.createDataFrame(
        [
            ("c", "1", bytearray("Intro para\n\nSecond para\fPage two".encode())),
            ("c", "2", bytearray(b"\xff\xfe\xfa")),
            ("c", "3", bytearray(b"%PDF-1.4")),
        ],
        "collection string, submission_id string, content binary",
    )
    manifest = spark.createDataFrame(
        [("c", "1", "u1", "txt"), ("c", "2", "u2", "txt"), ("c", "3", "u3", "pdf"), ("c", "4", "", "txt")],
        "collection string, id string, submission_url string, format string",
    )
    rows = extract_blocks(files, manifest).collect()
    good = sorted((r["page"], r["block_no"], r["text"]) for r in rows if r["submission_id"] == "1")
    assert good == [(0, 0, "Intro para"), (0, 1, "Second para"), (1, 0, "Page two")]
    errors = {r["submission_id"]: r["error"] for r in rows if r["error"] is not None}
    assert set(errors) == {"2", "3"}
    assert "UnicodeDecodeError" in errors["2"] and "no decoder" in errors["3"]

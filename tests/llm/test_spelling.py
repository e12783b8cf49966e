"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from lexigroup.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def wanted(counts, min_count=5, dominance=5):
    words = {w: n for w, n in counts.items() if n >= min_count and len(w) >= 6}
    rows = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(v, w)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        usual = best is not None and words[best] >= dominance * n
        rows[w] = [n, len(near), best if usual else None, words[best] if usual else None]
    for w, row in rows.items():
        root = w
        while rows[root][2]:
            root = rows[root][2]
        row.append(root)
    return {(w, *row) for w, row in rows.items()}


def made_up_words(n):
    """Made up for the test: words over few letters, many of them one edit apart."""
    draw = random.Random(3)
    counts = Counter()
    while len(counts) < n:
        word = "".join(draw.choice("abéß") for _ in range(draw.choice([5, 6, 6, 7, 7, 8, 12])))
        counts[word] = draw.choice([4, 5, 6, 30, 160, 900])
    counts["a" * 300] = 5
    counts["a" * 301] = 25
    return counts


@pytest.mark.parametrize("block", [8, 2048])
def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    counts = made_up_words(700)
    rows = [(" ".join([w.upper() if w.isascii() else w] * n),) for w, n in counts.items()]
    rows += [(None,), ("",), ("12 _ ,",)]
    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string").repartition(4)).collect()}
    assert got == wanted(counts)


def test_chains_end_at_the_last_form(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(9)]
    got = {tuple(r) for r in spelling.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert got == {(w, "w9") for w, _ in chain}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0

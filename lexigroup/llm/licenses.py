"""Licence notices in documents, by fingerprints and banded alignment.

Runs of three words of each template are hashed and winnowed: of every few
neighbouring fingerprints the smallest is kept.  An inverted index of these
finds where a template may stand in a document, and a banded alignment of the
words around that place reports how much of the template is there and where.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
RUN, WINDOW = 3, 3


#: Bits for a place in a text, in numbers that hold (words, minus first index, minus last index).
BITS = 21


def banded_alignment(a: np.ndarray, b: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most words of ``a`` found in order in ``b``, and the first and last index of them in ``b``.

    Word i of ``a`` may only stand within ``band`` of index i + ``shift``.
    Among alignments with equally many words the shortest span wins.
    """
    top = (1 << BITS) - 1
    # Best alignment that ends before each index of b.
    row = np.full(len(b) + 1, top, np.int64)
    for i, word in enumerate(a.tolist()):
        low, high = max(0, i + shift - band), min(len(b), i + shift + band + 1)
        if low >= high:
            continue
        at = low + np.flatnonzero(b[low:high] == word)
        old = row[at] >> BITS
        old = np.where(old >> BITS, old, top - at) + (1 << BITS)
        row[at + 1] = np.maximum(row[at + 1], (old << BITS) + top - at)
        np.maximum.accumulate(row[low : high + 1], out=row[low : high + 1])
    best = int(row.max())
    return best >> 2 * BITS, top - (best >> BITS & top), top - (best & top)


class TemplateIndex:
    """Winnowed fingerprints of the templates."""

    def __init__(self, templates: list[tuple[str, str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.names = [name for name, _ in templates]
        self.words: dict[str, int] = {}
        self.texts = [[self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall(text.lower())] for _, text in templates]
        self.size = len(self.words) + 1
        self.texts = [np.array(text, np.int64) for text in self.texts]
        self.counts = [np.unique(text, return_counts=True) for text in self.texts]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for t, text in enumerate(self.texts):
            keys = self.runs(text).tolist()
            ranks = [zlib.crc32(str(k).encode()) for k in keys]
            chosen = set()
            for i in range(max(1, len(keys) - WINDOW + 1)):
                chosen.add(min(range(i, min(i + WINDOW, len(keys))), key=lambda p: (ranks[p], -p), default=None))
            for p in chosen - {None}:
                self.places.setdefault(keys[p], []).append((t, p))
        self.keys = np.array(sorted(self.places), np.int64)

    def runs(self, ids: np.ndarray) -> np.ndarray:
        """A number for each run of three words."""
        return (ids[:-2] * self.size + ids[1:-1]) * self.size + ids[2:]

    def scan(self, text: str | None) -> list[dict]:
        """Every template found in the whole text, with the code points it covers."""
        words = WORD.findall((text or "").lower())
        if len(words) < RUN or not self.keys.size:
            return []
        ids = np.fromiter(map(self.words.get, words, (0,) * len(words)), np.int64, len(words))
        keys = self.runs(ids)
        near = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys[np.minimum(near, self.keys.size - 1)] == keys)
        if not hits.size:
            return []
        starts: dict[int, Counter[int]] = {}
        for at in hits.tolist():
            for t, p in self.places[int(keys[at])]:
                starts.setdefault(t, Counter())[at - p] += 1
        found, spans = [], None
        for t, candidates in starts.items():
            template = self.texts[t]
            # One alignment also covers the candidates within a step of its own.
            step = len(template) // 20
            band = 2 + len(template) // 10 + step
            needed = self.min_coverage * len(template)
            if len(ids) < needed:
                continue
            known, counts = self.counts[t]
            tried, taken = [], []
            for start in sorted(candidates, key=lambda c: (-candidates[c], c)):
                if any(abs(start - s) <= step for s in tried) or any(a - needed + band < start <= b for a, b in taken):
                    continue
                low = max(0, start - band)
                part = ids[low : start + len(template) + band]
                if len(part) < needed or np.minimum(np.bincount(part, minlength=self.size)[known], counts).sum() < needed:
                    continue
                tried.append(start)
                n, first, last = banded_alignment(template, part, start - low, band)
                if n < needed:
                    continue
                taken.append((low + first, low + last))
                if spans is None:
                    spans = [m.span() for m in WORD.finditer(text)]
                    if len(spans) != len(words):  # lower-casing changed the words
                        spans = [m.span() for m in WORD.finditer(text.lower())]
                found.append({
                    "license": self.names[t], "template": t, "words": n, "coverage": n / len(template),
                    "start": spans[low + first][0], "end": spans[low + last][1],
                })
        # A notice that lies mostly in a longer one is part of it, or is the same one read with a worse template.
        found.sort(key=lambda f: (-f["words"], -f["coverage"], f["start"], f["template"]))
        outer: list[dict] = []
        for f in found:
            if not any(2 * (min(o["end"], f["end"]) - max(o["start"], f["start"])) > f["end"] - f["start"] for o in outer):
                outer.append(f)
        return sorted(outer, key=lambda f: f["start"])


FOUND = "array<struct<license:string,template:int,words:int,coverage:double,start:int,end:int>>"
FOUND_ARROW = pa.list_(pa.struct([
    ("license", pa.string()), ("template", pa.int32()), ("words", pa.int32()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32()),
]))


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]], min_coverage: float = 0.9) -> DataFrame:
    """One row per licence notice in ``documents``, which needs ``doc_id`` and ``text``.

    ``templates`` is a list of (name, text) that fits in memory; texts of fewer than three
    words are never found.  ``coverage`` is the share of the template's words
    that stand there in order; ``start`` and ``end`` delimit the notice in
    code points.  Null and empty texts have no rows, repeated rows each have
    their own.  Other columns are not returned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, min_coverage)
        for batch in batches:
            found = pa.array([index.scan(t.as_py()) for t in batch.column("text")], FOUND_ARROW)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "found"])

    rows = documents.select("doc_id", "text")
    schema = documents.select("doc_id").schema.add("found", rows.selectExpr(f"cast(null as {FOUND}) f").schema["f"].dataType)
    return rows.mapInArrow(scan, schema).select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")

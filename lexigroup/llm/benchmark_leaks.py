"""Benchmark items inside documents, also with small edits.

Documents and items are sequences of words.  A lossless filter first keeps the
windows of an item's size that hold enough of the word triples of such items to
be within the allowed number of edits.  Each window and each item is then
embedded by repeated CGK random walks, which turn edit distance into Hamming
distance; sampled steps of the walks are the keys of a locality-sensitive hash.
Colliding items are verified by their exact edit distance.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigroup.session import small_rows

WORD = re.compile(r"\w+")
#: Walks per window, and steps compared in each; tests measure the recall.
WALKS, SAMPLED = 48, 2
MIN_WORDS = 5
#: Characters of text searched at once; a longer text is searched alone.
STRETCH = 1 << 22


def best_substring(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Least edits from ``pattern`` to a substring of ``text``, and where the first such one ends.

    Myers' bit-vector method, with one bit for each word of the pattern.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        where[word] |= 1 << i
    up, down, edits = full, 0, size
    best, end = size, 0
    for j, word in enumerate(text):
        same = where.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        plus = down | (full & ~(diagonal | up))
        minus = up & diagonal
        edits += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        if edits < best:
            best, end = edits, j + 1
    return best, end


def listed(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value its index in the sorted ``known``, and whether it is there."""
    at = np.minimum(np.searchsorted(known, values), known.size - 1)
    return at, known[at] == values


def distinct_words(windows: np.ndarray) -> np.ndarray:
    """The number of distinct words in each window."""
    return 1 + (np.diff(np.sort(windows, axis=1), axis=1) != 0).sum(axis=1)


class LeakIndex:
    """The benchmark's word pairs and triples, and the hashed random walks of its items."""

    def __init__(self, items: list[tuple[int, str]], min_similarity: float):
        random = np.random.default_rng(20)
        self.words: dict[str, int] = {}
        by_size: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
        for item_id, text in items:
            found = WORD.findall((text or "").lower())
            if len(found) >= MIN_WORDS:
                by_size[len(found)].append((item_id, [self.words.setdefault(w, len(self.words) + 1) for w in found]))
        self.codes = random.integers(1, 2**63, len(self.words) + 2, np.uint64) | np.uint64(1)
        self.base = len(self.words) + 1
        texts = [np.array(ids) for group in by_size.values() for _, ids in group]
        pairs = [ids[:-1] * self.base + ids[1:] for ids in texts]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        triples = [listed(pair[:-1], self.pairs)[0] * self.base + ids[2:] for pair, ids in zip(pairs, texts)]
        self.triples = np.unique(np.concatenate(triples)) if triples else np.zeros(0, np.int64)
        self.groups = []
        for size, group in sorted(by_size.items()):
            edits = math.floor(size * (1 - min_similarity) + 1e-9)
            walk = {
                "odd": random.integers(1, 2**63, (2 * size, WALKS, 1), np.uint64) | np.uint64(1),
                "steps": np.sort(random.integers(0, 2 * size, (WALKS, SAMPLED)), axis=1),
                "mix": random.integers(1, 2**63, (WALKS, SAMPLED), np.uint64) | np.uint64(1),
            }
            keys = self.embed(np.array([ids for _, ids in group]), walk)
            buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
            for w in range(WALKS):
                for k, key in enumerate(keys[w].tolist()):
                    buckets[w, key].append(k)
            own = np.unique(np.concatenate([self.triples_at(np.array(ids)) for _, ids in group]))
            variety = min(len(set(ids)) for _, ids in group) - edits
            self.groups.append((size, edits, variety, own, group, walk, dict(buckets), np.unique(keys)))

    def embed(self, windows: np.ndarray, walk: dict) -> np.ndarray:
        """Hash keys (walk, window) of the sampled steps of each random walk.

        A walk reads the word under its pointer at each step and moves on or
        stays by a random bit of (step, word), so two walks fall back into
        step after an edit.
        """
        count, size = windows.shape
        codes = np.concatenate([self.codes[windows], np.full((count, 1), self.codes[-1])], axis=1)
        at = np.zeros((WALKS, count), np.int64)
        rows, keys = np.arange(count), np.zeros((WALKS, count), np.uint64)
        for step in range(int(walk["steps"].max()) + 1):
            seen = codes[rows, at]
            for s in range(SAMPLED):
                if (mine := walk["steps"][:, s] == step).any():
                    keys[mine] += seen[mine] * walk["mix"][mine, s : s + 1]
            at = np.minimum(at + ((seen * walk["odd"][step]) >> np.uint64(63)).astype(np.int64), size)
        return keys

    def triples_at(self, ids: np.ndarray) -> np.ndarray:
        """The benchmark's word triple that begins at each word; their number stands for none."""
        pair, known = listed(ids[:-1] * self.base + ids[1:], self.pairs)
        known &= (ids[:-1] > 0) & (ids[1:] > 0)
        both = np.flatnonzero(known[:-1] & known[1:])
        triple, known = listed(pair[both] * self.base + ids[both + 2], self.triples)
        found = np.full(len(ids), self.triples.size)
        found[both[known]] = triple[known]
        return found

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items it contains, each with its best place."""
        results: list[list[dict]] = []
        stretch, chars = [], 0
        for text in texts:
            if stretch and chars + len(text or "") > STRETCH:
                results += self.search_stretch(stretch)
                stretch, chars = [], 0
            stretch.append(text or "")
            chars += len(text or "")
        return results + self.search_stretch(stretch)

    def search_stretch(self, texts: list[str]) -> list[list[dict]]:
        """Search some texts as one row of words, with room for the longest item after each."""
        results: list[list[dict]] = [[] for _ in texts]
        if not self.groups or not texts:
            return results
        gap = np.zeros(self.groups[-1][0], np.int64)
        held, parts, inside = [], [], []
        for text in texts:
            words = WORD.findall(text.lower())
            held.append(np.fromiter(map(self.words.get, words, (0,) * len(words)), np.int64, len(words)))
            parts += [held[-1], gap]
            inside += [np.ones(len(words), bool), gap > 0]
        row, inside = np.concatenate(parts), np.concatenate(inside)
        begins = np.cumsum([0] + [len(ids) + len(gap) for ids in held])
        triples = self.triples_at(row)
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for size, edits, variety, own, group, walk, buckets, all_keys in self.groups:
            # An edit spoils at most three triples of a window.
            last = len(row) - size + 1
            counted = np.zeros(self.triples.size + 1, np.int32)
            counted[own] = 1
            counted[-1] = 0
            before = np.concatenate([[0], np.cumsum(counted[triples])])
            enough = before[size - 2 : size - 2 + last] - before[:last] >= size - 2 - 3 * edits
            places = np.flatnonzero(enough & inside[:last])
            windows, tried = np.lib.stride_tricks.sliding_window_view(row, size), set()
            # An edit takes at most one distinct word away; one word over and over resembles no item.
            varied = [distinct_words(windows[places[low : low + 4096]]) >= variety for low in range(0, len(places), 4096)]
            if not varied or not (places := places[np.concatenate(varied)]).size:
                continue
            texts_of = np.searchsorted(begins, places, "right") - 1
            owners = list(zip(texts_of.tolist(), (places - begins[texts_of]).tolist()))
            for low in range(0, len(places), 4096):
                keys = self.embed(windows[places[low : low + 4096]], walk)
                for w, k in np.argwhere(np.isin(keys, all_keys)).tolist():
                    n, place = owners[low + k]
                    for item in buckets.get((w, int(keys[w, k])), ()):
                        tried.add((n, item, place))
            # Windows that overlap are verified as one stretch.
            runs: list[list[int]] = []
            for n, item, place in sorted(tried):
                if runs and runs[-1][:2] == [n, item] and place <= runs[-1][3] + size:
                    runs[-1][3] = place
                else:
                    runs.append([n, item, place, place])
            for n, item, first, final in runs:
                item_id, pattern = group[item]
                low = max(0, first - edits)
                part = held[n][low : final + size + edits].tolist()
                distance, end = best_substring(pattern, part)
                if distance <= edits and ((n, item_id) not in best or distance < best[n, item_id][0]):
                    back = best_substring(pattern[::-1], part[max(0, end - size - edits) : end][::-1])[1]
                    best[n, item_id] = distance, low + end - back, low + end, size
        for (n, item_id), (distance, first, end, size) in best.items():
            spans = [m.span() for m in WORD.finditer(texts[n].lower())]
            results[n].append({"item_id": item_id, "edits": distance, "similarity": 1 - distance / size, "start": spans[first][0], "end": spans[end - 1][1]})
        return [sorted(r, key=lambda x: (x["start"], x["item_id"])) for r in results]


LEAKS = "array<struct<item_id:bigint,edits:int,similarity:double,start:int,end:int>>"
LEAKS_ARROW = pa.list_(pa.struct([
    ("item_id", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64()), ("start", pa.int32()), ("end", pa.int32()),
]))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, items_per_pass: int = 20_000) -> DataFrame:
    """Add ``leaks``, the benchmark items that each document contains.

    ``documents`` needs ``text`` and ``benchmark`` an integer ``item_id`` and
    ``text``.  An item is contained if some stretch of the document differs
    from it by at most the share 1 - ``min_similarity`` of the item's words,
    counted as inserted, removed and replaced words; case and punctuation
    don't count.  Each item is reported once per document, at its best place.
    Items of fewer than five words name nothing and are left out, as are
    those without an id.  Null and empty texts contain nothing.

    About ``items_per_pass`` items at a time go to the executors; a larger
    benchmark takes several passes over the documents.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, math.ceil(items.count() / items_per_pass))
    keep = [c for c in documents.columns if c != "leaks"]
    found = documents.select(*(F.col(f"`{c}`") for c in keep))
    leaks = found.selectExpr(f"cast(null as {LEAKS}) leaks").schema["leaks"].dataType
    context = documents.sparkSession.sparkContext
    for part in range(passes):
        rows = small_rows(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part))
        shared = context.broadcast(sorted((r["item_id"], r["text"]) for r in rows))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, first=part == 0) -> Iterator[pa.RecordBatch]:
            index = LeakIndex(shared.value, min_similarity)
            for batch in batches:
                new = index.search(batch.column("text").to_pylist())
                if not first:
                    new = [a + b for a, b in zip(batch.column("leaks").to_pylist(), new)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(new, LEAKS_ARROW)], names=[*keep, "leaks"])

        found = found.mapInArrow(search, documents.select(*(F.col(f"`{c}`") for c in keep)).schema.add("leaks", leaks))
    return found

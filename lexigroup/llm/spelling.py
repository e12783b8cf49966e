"""Groups of spelling variants: words that differ by one letter, led by the most frequent.

Words that one edit separates agree in their first or in their last half.  They
are brought together by these halves and compared in blocks through a position
index: for each position and letter, a bit set of the block's words that have
the letter there.  A word is looked up with a few operations on whole bit sets
per letter.  They follow the words without an error so far and those with one
at the same time; after a missing or additional letter, positions are shifted
by one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.llm.storage import LOWER, UPPER, written

LETTERS = "A-Za-zÀ-ÿ"
TO_LOWER = str.maketrans(UPPER, LOWER)
#: Words of one half that are compared in one block, and words counted before a task passes them on.
BLOCK = 2048
HELD_WORDS = 1_000_000


def word_counts(documents: DataFrame, min_letters: int = 6) -> DataFrame:
    """(word, n) of all runs of letters with at least ``min_letters`` of them, A-Z in lower case."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def lowered() -> pa.RecordBatch:
            words = [w.lower() if w.isascii() else w.translate(TO_LOWER) for w in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield lowered()
                    counts.clear()
        yield lowered()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_halves(min_letters: int) -> Column:
    """The halves under which a word meets all words at a distance of one edit.

    A half belongs to the length of the shorter word of a pair, which is that
    of this word or one less.
    """
    size = F.char_length("word")

    def halves(shorter: Column) -> list[Column]:
        first = F.floor(shorter / 2).cast("int")
        return [
            F.struct(shorter.alias("size"), F.lit(False).alias("tail"), F.substr("word", F.lit(1), first).alias("half")),
            F.struct(shorter.alias("size"), F.lit(True).alias("tail"), F.substr("word", size - shorter + first + 1).alias("half")),
        ]

    return F.explode(F.when(size > min_letters, F.array(*halves(size), *halves(size - 1))).otherwise(F.array(*halves(size))))


def position_index(words: list[str]) -> tuple[np.ndarray, dict[str, int], dict[int, np.ndarray]]:
    """Bit sets over ``words``: by position and letter, and by length; and the number of each letter."""
    letters = {c: i for i, c in enumerate(sorted(set("".join(words))))}
    longest = max(map(len, words))
    # Two more positions, which no word has, for shifted lookups.
    bits = np.zeros((longest + 2, len(letters), -(-len(words) // 64) * 8), np.uint8)
    sizes = {n: np.zeros(bits.shape[2], np.uint8) for n in set(map(len, words))}
    for i, word in enumerate(words):
        byte, bit = i >> 3, 1 << (i & 7)
        sizes[len(word)][byte] |= bit
        for place, c in enumerate(word):
            bits[place, letters[c], byte] |= bit
    return bits.view(np.uint64), letters, {n: s.view(np.uint64) for n, s in sizes.items()}


def one_edit_apart(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) in ``words`` of all ordered pairs that one edit separates; words are distinct."""
    bits, letters, sizes = position_index(words)
    none = np.zeros(bits.shape[2], np.uint64)
    for n in sizes:
        asked = np.array([i for i, w in enumerate(words) if len(w) == n])
        codes = np.array([[letters[c] for c in words[i]] for i in asked])
        for low in range(0, len(asked), 256):
            some = codes[low : low + 256]
            exact = np.full((len(some), len(none)), ~np.uint64(0))
            replaced, missing, added = (np.zeros_like(exact) for _ in range(3))
            for place in range(n):
                here = bits[place, some[:, place]]
                # ``missing``: the other word lacks a letter of this one; ``added``: it has one more.
                missing = exact | (missing & bits[place - 1, some[:, place]]) if place else exact
                added = (added | exact) & bits[place + 1, some[:, place]]
                replaced = (replaced & here) | (exact & ~here)
                exact = exact & here
            near = (replaced & sizes[n]) | (missing & sizes.get(n - 1, none)) | ((added | exact) & sizes.get(n + 1, none))
            i, word = np.nonzero(near)
            found, bit = np.nonzero(np.unpackbits(near[i, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield asked[low + i[found]], word[found] * 64 + bit


def near_words(vocabulary: DataFrame, min_letters: int = 6) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of words of ``vocabulary`` (word, n) that one edit separates.

    A half that many words share is dealt out in pairs of groups, so that no
    task holds more than two groups of it.
    """
    halves = vocabulary.select("word", "n", shared_halves(min_letters).alias("h")).select("word", "n", "h.*")
    key = ["size", "tail", "half"]
    crowds = halves.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("groups"), F.count(F.lit(1)).alias("words")).where("words > 1")
    own = F.pmod(F.xxhash64("word"), F.col("groups")).cast("int")
    paired = written(
        halves.join(crowds.drop("words"), key).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .select(*key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "word", "n"),
        "word-halves",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, int] = {}
        last = None

        def pairs() -> Iterator[pa.RecordBatch]:
            words, counts = list(held), np.array(list(held.values()))
            for i, j in one_edit_apart(words):
                names = [pa.array([words[k] for k in side], pa.string()) for side in (i, j)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(counts[j], pa.int64())], names=["word", "near", "near_n"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*key, "low", "high", "word", "n")]
            for *group, word, n in zip(*columns):
                # Small groups share a block, of fewer words if they are long.
                if group != last and len(held) * max(group[0], 32) >= BLOCK * 32:
                    yield from pairs()
                    held.clear()
                last = group
                held[word] = n
        if held:
            yield from pairs()

    tasks = max(1, math.ceil(paired.count() / (8 * BLOCK)))
    group = [*key, "low", "high"]
    return paired.repartition(tasks, *group).sortWithinPartitions(*group).mapInArrow(compare, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where the chain of forms from each word ends.

    Every step doubles the stretch of the chain that a row has behind it.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        roots = joined.select("word", "root")
        if not joined.where("moved").limit(1).count():
            return roots


def spelling_variants(documents: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Every frequent word of the documents with the more usual word it is a variant of.

    Words are maximal runs of Latin letters in ``text``, with A-Z in lower case,
    that have ``min_letters`` letters and occur ``min_count`` times.  Two words
    are near if one letter added, removed or replaced turns one into the other.
    The ``form`` of a word is its most frequent near word, the first by code
    points among equals, if that is ``dominance`` times as frequent as the word;
    otherwise it is null.  Returns word, n, n_near, form, form_n and ``root``,
    the end of the chain of forms or the word itself.  Null and empty texts have
    no words; each repeated row counts.
    """
    counts = word_counts(documents, min_letters).where(F.col("n") >= min_count)
    vocabulary = written(counts, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary, min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= dominance * F.col("n")
    formed = written(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

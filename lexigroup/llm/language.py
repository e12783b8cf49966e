"""Language identification by cross-parsing.

A suffix automaton of labelled text recognises every substring of it.  Another
text is parsed greedily into the longest phrases that the automaton knows; the
fewer phrases it needs, the closer the text is to the language.  Phrase counts
are weighted with the logarithm of the sample's length, which gives the
cross-parsing estimate of the entropy in bits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigroup.session import small_rows

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
STRETCH = 256


def letters(text: str) -> str:
    """Lower-case letters of a text with one space for everything else."""
    return NOT_LETTERS.sub(" ", text.lower())


def suffix_automaton(text: str) -> dict:
    """The start state; a state maps each possible next character to a state."""
    states: list[dict] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new, p = len(states), last
        states.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in states[p]:
            states[p][c] = new
            p = link[p]
        if p >= 0:
            q = states[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(states)
                states.append(dict(states[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and states[p].get(c) == q:
                    states[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    for state in states:
        for c, target in state.items():
            state[c] = states[target]
    return states[0]


class LanguageModel:
    """Suffix automata of the languages' samples."""

    def __init__(self, samples: dict[str, str]):
        self.languages = {
            lang: (suffix_automaton(sample), math.log2(len(sample) + 1)) for lang, sample in sorted(samples.items())
        }

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the whole text and a score from 0 to 1.

        The score is one minus the phrases per letter: 0 when no two letters
        in a row are known.  Equal languages are decided by name.  A parse
        stops only once it needs more than the best complete one.
        """
        text = letters(text or "").strip()
        if not text or not self.languages:
            return UNKNOWN, 0.0
        probe = text[:STRETCH]
        order = sorted((phrase_count(root, probe) * weight, lang) for lang, (root, weight) in self.languages.items())
        best, phrases, best_lang = math.inf, len(text), UNKNOWN
        for _, lang in order:
            root, weight = self.languages[lang]
            n = phrase_count(root, text, best / weight)
            if (n * weight, lang) < (best, best_lang):
                best, phrases, best_lang = n * weight, n, lang
        return best_lang, max(0.0, 1 - phrases / len(text))


def phrase_count(root: dict, text: str, limit: float = math.inf) -> int:
    """Number of phrases of the greedy parse; it may end early once over ``limit``."""
    n, state, start = 1, root, root.get
    for at in range(0, len(text), STRETCH):
        for c in text[at : at + STRETCH]:
            state = state.get(c)
            if state is None:
                n += 1
                state = start(c, root)
        if n > limit:
            break
    return n


def training_samples(labelled: DataFrame, documents_per_language: int = 200, chars_per_document: int = 400) -> dict[str, str]:
    """A bounded sample of labelled text for each language.

    Takes the stretch after the first fifth of the ``documents_per_language``
    documents with the smallest hashes, so that neither the row order nor one
    large source decides what is learned.
    """
    text_hash = F.xxhash64("text")
    texts = labelled.where("lang is not null and text is not null")
    first = Window.partitionBy("lang").orderBy("h")
    chosen = (
        texts.select("lang", text_hash.alias("h")).distinct()
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= documents_per_language)
    )
    hashes = [r["h"] for r in small_rows(chosen.select("h"))]
    piece = F.substring("text", (F.char_length("text") / 5).cast("int") + 1, F.lit(chars_per_document))
    pieces = texts.where(text_hash.isin(hashes)).groupBy("lang", text_hash.alias("h")).agg(F.min(piece).alias("piece"))
    samples: dict[str, list[str]] = {}
    for r in sorted(small_rows(pieces), key=lambda r: (r["lang"], r["h"])):
        samples.setdefault(r["lang"], []).append(letters(r["piece"]).strip())
    return {lang: " ".join(pieces) for lang, pieces in samples.items() if "".join(pieces)}


def identify_languages(documents: DataFrame, samples: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``documents``.

    ``keep`` names the columns to return, all by default; columns named like
    the new ones are replaced.  Texts without a letter and null texts are
    ``und`` with score 0, as is everything when there is no sample.
    """
    keep = [c for c in (keep or documents.columns) if c not in ("lang_pred", "score")]
    shared = documents.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built for each task, so that a worker doesn't keep it when it goes on to other work.
        model = LanguageModel(shared.value)
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new], names=[*keep, "lang_pred", "score"])

    needed = documents.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, "text"])))
    schema = documents.select(*(F.col(f"`{c}`") for c in keep)).schema.add("lang_pred", "string").add("score", "double")
    return needed.mapInArrow(predict, schema)

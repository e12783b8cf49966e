"""Tokenising presets as JVM-side array expressions.

All presets keep the order of the text and never cross a document.

============  ===========  =======  =======  =======
preset        punctuation  symbols  numbers  hyphens
============  ===========  =======  =======  =======
statistics    drop         drop     keep     split
reading       keep         keep     keep     split
default       keep         keep     keep     split
words         drop         drop     drop     split
cooccurrence  deleted      keep     drop     deleted
============  ===========  =======  =======  =======
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexigroup.functions.text import ALL_TOKEN, STATS_TOKEN, col_

PRESETS = ("statistics", "reading", "default", "words", "cooccurrence")


def tokenize(text, preset: str = "statistics") -> Column:
    """Ordered tokens of ``text`` under a preset, case kept (except cooccurrence)."""
    t = F.coalesce(col_(text), F.lit(""))
    if preset == "statistics":
        return F.regexp_extract_all(t, F.lit(STATS_TOKEN), 0)
    if preset in ("reading", "default"):
        return F.regexp_extract_all(t, F.lit(ALL_TOKEN), 0)
    if preset == "words":
        return drop_numbers(F.regexp_extract_all(t, F.lit(STATS_TOKEN), 0))
    if preset == "cooccurrence":
        cleaned = F.lower(F.regexp_replace(t, r"\p{P}", ""))
        parts = F.split(cleaned, r"(?U)\s+")
        return F.filter(parts, lambda x: (x != "") & ~x.rlike(r"\p{Nd}"))
    raise ValueError(f"unknown preset {preset!r}")


def drop_numbers(tokens) -> Column:
    """Drop tokens that contain a digit."""
    return F.filter(col_(tokens), lambda x: ~x.rlike(r"\p{Nd}"))


def remove_tokens(tokens, stopwords=(), min_nchar: int = 2) -> Column:
    """Remove stop words (ignoring case) and tokens shorter than ``min_nchar``.

    The gaps close up.  Stop words are a literal array, so the test is a
    hash-free linear scan of a short list per token; long lists should be
    applied with a broadcast join instead.
    """
    stop = [w.lower() for w in stopwords]
    if stop:
        stop_arr = F.array(*[F.lit(w) for w in stop])
        return F.filter(
            col_(tokens),
            lambda x: (F.length(x) >= min_nchar) & ~F.array_contains(stop_arr, F.lower(x)),
        )
    return F.filter(col_(tokens), lambda x: F.length(x) >= min_nchar)


def lower_all(tokens) -> Column:
    return F.transform(col_(tokens), lambda x: F.lower(x))


def statistics_tokens(text, stopwords=(), min_nchar: int = 2) -> Column:
    """The filtered token sequence used for statistics."""
    return remove_tokens(tokenize(text, "statistics"), stopwords, min_nchar)

"""Scalar text expressions, all built from Spark's JVM-side functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens of the statistics preset: numbers with inner separators
# ("2,750", "10.1111", "450gl") and runs of letters, marks, digits and
# underscores joined by apostrophes or dots ("isn't", "e.g").
STATS_TOKEN = (
    r"\p{N}+(?:[.,]\p{N}+)+[\p{L}\p{M}\p{N}_]*"
    r"|[\p{L}\p{M}\p{N}_]+(?:['.][\p{L}\p{M}\p{N}_]+)*"
)

# The default and reading presets also keep every other non-space
# character as a one-character token (punctuation and symbols).
ALL_TOKEN = STATS_TOKEN + r"|\S"

# Unicode white space, for trimming the way people read it (line breaks,
# tabs, no-break spaces), not only ASCII blanks.
_WS_EDGES = r"(?U)^\s+|\s+$"

# Leading honorifics removed from author names, longest first; only one is
# removed, case-sensitively.  'Professor' has no trailing space on purpose.
HONORIFICS = [
    "Mr and Mrs ",
    "Mr & Mrs ",
    "Assoc Prof ",
    "The Hon ",
    "Professor",
    "Dame ",
    "Miss ",
    "Prof ",
    "Hon ",
    "Mrs ",
    "Sir ",
    "Rev ",
    "Mr ",
    "Ms ",
    "Dr ",
    "Cr ",
]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), _WS_EDGES, "")


def fold_quotes(c) -> Column:
    """Replace the right single quotation mark with an apostrophe."""
    return F.translate(col_(c), "’", "'")


def honorific_pattern(honorifics: list[str] = HONORIFICS) -> str:
    ordered = sorted(honorifics, key=len, reverse=True)
    return "^(?:" + "|".join(r"\Q" + h + r"\E" for h in ordered) + ")"


def normalise_author(c, honorifics: list[str] = HONORIFICS) -> Column:
    """Trim, remove at most one leading honorific, and trim again."""
    trimmed = strip_ws(c)
    return strip_ws(F.regexp_replace(trimmed, honorific_pattern(honorifics), ""))


def clean_text(
    c,
    quotes: bool = True,
    printable: bool = False,
    lower: bool = False,
    punct: bool = False,
    squish: bool = False,
) -> Column:
    """Optional cleaning steps, in a fixed order.

    quotes folds curly apostrophes; printable turns white-space controls
    into spaces and deletes other non-printing characters; lower lower-cases;
    punct deletes Unicode punctuation; squish trims and collapses white space.
    """
    out = col_(c)
    if quotes:
        out = fold_quotes(out)
    if printable:
        out = F.regexp_replace(out, r"[\t\n\r\f\x0B\x{85}\x{A0}\x{2028}\x{2029}]", " ")
        out = F.regexp_replace(out, r"[\p{Cc}\p{Cf}]", "")
    if lower:
        out = F.lower(out)
    if punct:
        out = F.regexp_replace(out, r"\p{P}", "")
    if squish:
        out = strip_ws(F.regexp_replace(out, r"(?U)\s+", " "))
    return out


def compose_key(*cols, sep: str = " ") -> Column:
    """Join key parts with a separator, skipping missing parts."""
    return F.concat_ws(sep, *[col_(c) for c in cols])


def glob_to_regex(glob: str) -> str:
    """Whole-token, case-insensitive Java regex for a glob (``*`` and ``?``)."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?is)^(?:" + "".join(parts) + ")$"


def fixed_to_regex(word: str) -> str:
    return "(?is)^(?:" + re.escape(word) + ")$"


_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"


def date_from_url(c, last: bool = False) -> Column:
    """Date from a ``yyyy/mon/d`` part of a URL (``mon`` a three-letter month), else NULL.

    Of several such parts the first counts, or with ``last`` the last.
    """
    rx = rf"(?i){'^.*' if last else ''}/(\d{{4}})/({_MONTHS})/(\d{{1,2}})(?!\d)"
    y = F.regexp_extract(col_(c), rx, 1)
    m = F.lower(F.regexp_extract(col_(c), rx, 2))
    d = F.regexp_extract(col_(c), rx, 3)
    month_no = F.array_position(F.array(*[F.lit(x) for x in _MONTHS.split("|")]), m)
    text = F.format_string("%s-%02d-%02d", y, month_no.cast("int"), d.cast("int"))
    return F.when(y != "", F.try_to_date(text, "yyyy-MM-dd"))


def percent(num, den, digits: int | None = None) -> Column:
    out = F.try_divide(col_(num).cast("double") * 100.0, col_(den).cast("double"))
    return F.round(out, digits) if digits is not None else out


def default_if_blank(c, default=None) -> Column:
    blank = F.nullif(col_(c), F.lit(""))
    return F.coalesce(blank, F.lit(default)) if default is not None else blank


def is_integer_text(c) -> Column:
    return col_(c).rlike(r"^[0-9]+$")

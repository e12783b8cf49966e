"""Documents as overlapping token segments, so one long document spreads over many tasks.

A segment is a *core* of at most ``size`` consecutive tokens plus up to
``halo`` tokens of context on each side.  Every token position belongs to
exactly one core; any window of at most ``halo`` tokens around a core
position lies inside the segment.  Window statistics are therefore exact
when each segment counts only what happens at its core positions (hits,
inside positions, pair starts, concordance lines), while looking at the
halo for context.

Columns of a segment row: the document keys, ``seg`` (0-based), ``start``
(0-based position of the segment's first token in the document),
``core_from`` and ``core_to`` (1-based, inclusive bounds of the core within
the segment's tokens) and ``tokens``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.session import broadcast_if_small, stored

SEGMENT_TOKENS = 4096
SEGMENT_HALO = 64


def segment(df: DataFrame, keys=("doc_id",), tokens_col: str = "tokens", size: int = SEGMENT_TOKENS,
            halo: int = SEGMENT_HALO) -> DataFrame:
    """Split each row's token array into cores of ``size`` tokens with ``halo`` context.

    Empty documents give one segment with an empty core.
    """
    t = F.col(tokens_col)
    n = F.size(t)
    n_seg = F.greatest(F.lit(1), F.ceil(n / F.lit(size)).cast("int"))
    step = df.select(*keys, t.alias("_t"), F.explode(F.sequence(F.lit(0), n_seg - 1)).alias("seg"))
    n = F.size("_t")
    core_start = F.col("seg") * size
    start = F.greatest(F.lit(0), core_start - halo)
    end = F.least(n, core_start + size + halo)
    return step.select(
        *keys,
        F.col("seg").cast("int").alias("seg"),
        start.cast("int").alias("start"),
        (core_start - start + 1).cast("int").alias("core_from"),
        (F.least(n, core_start + size) - start).cast("int").alias("core_to"),
        F.slice("_t", start + 1, F.greatest(F.lit(0), end - start)).alias("tokens"),
    )


def in_core(p: Column) -> Column:
    """Whether a 1-based position of the segment's tokens is in its core."""
    return (p >= F.col("core_from")) & (p <= F.col("core_to"))


def core_tokens(tokens="tokens") -> Column:
    """The tokens of the segment's core."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.slice(t, F.col("core_from"), F.greatest(F.lit(0), F.col("core_to") - F.col("core_from") + 1))


def document_position(p: Column) -> Column:
    """1-based position in the document of a 1-based position in the segment."""
    return (F.col("start") + p).cast("int")


def feature_counts(segs: DataFrame, keys=("doc_id",)) -> DataFrame:
    """``(*keys, feature, n)``: how often each token occurs in each document.

    Tokens are counted inside their segment.  Only the counts of documents with
    several segments are shuffled to be added up, so most counts never move.
    """
    keys = list(keys)
    whole = (F.col("seg") == 0) & (F.col("core_to") == F.size("tokens"))

    def counted(rows: DataFrame) -> DataFrame:
        # Equal tokens are neighbours once sorted: a count is the distance from one first token to the next.
        sorted_ = rows.select(*keys, F.sort_array(core_tokens()).alias("_w")).where(F.size("_w") > 0)
        places = F.sequence(F.lit(1), F.size("_w"))
        firsts = F.filter(places, lambda p: (p == 1) | (F.get("_w", p - 1) != F.get("_w", p - 2)))
        runs = F.transform("_f", lambda p, i: F.struct(F.get("_w", p - 1).alias("feature"), (F.coalesce(F.get("_f", i + 1), F.size("_w") + 1) - p).cast("long").alias("n")))
        return sorted_.select("*", firsts.alias("_f")).select(*keys, F.inline(runs))

    several = counted(segs.where(~whole)).groupBy(*keys, "feature").agg(F.sum("n").alias("n"))
    return counted(segs.where(whole)).unionByName(several)


def segments_from_pages(
    pages: DataFrame,
    keys=("doc_id",),
    tokens_col: str = "tokens",
    size: int = SEGMENT_TOKENS,
    halo: int = SEGMENT_HALO,
) -> DataFrame:
    """Segments of documents given as ordered page token arrays, never a whole document.

    ``pages`` has ``(*keys, page, tokens)``.  The pages of a document that fits
    one segment are gathered as they are.  In longer ones, each page's position
    comes from a running sum over narrow ``(document, page, size)`` rows; the
    page then sends the pieces of its tokens that fall in a segment's core or
    halo to that segment.  Either way tokens are shuffled once, by ``(document,
    segment)``.  Documents without tokens give no segments.  The result has the
    columns of :func:`segment`.
    """
    keys = list(keys)
    from pyspark.sql import Window

    known = F.lit(True)
    for c in [*keys, "page"]:
        known = known & F.col(c).isNotNull()
    sized = pages.where(known).select(*keys, "page", F.col(tokens_col).alias("_t"), F.size(tokens_col).alias("_n"))
    doc = Window.partitionBy(*keys)
    before = doc.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    # Offsets are computed on narrow rows, and kept for the pages of long documents only.
    offsets = sized.select(*keys, "page", "_n").select(
        *keys,
        "page",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(doc).alias("_total"),
    ).where(F.col("_total") > size)
    long_pages = broadcast_if_small(pages.sparkSession, stored(offsets, "offsets"), 500_000)
    placed = sized.where(F.col("_n") > 0).join(long_pages, [*keys, "page"], "left")
    n_seg = F.ceil(F.col("_total") / F.lit(size)).cast("long")
    k_min = F.greatest(F.lit(0), F.floor((F.col("_off") - halo) / F.lit(size)) - 1)
    k_max = F.least(n_seg - 1, F.floor((F.col("_off") + F.col("_n") - 1 + halo) / F.lit(size)))
    short = F.col("_total").isNull()
    segs = F.when(short, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(k_min.cast("long"), k_max.cast("long")))
    pieces = placed.select(*keys, "page", "_t", "_n", "_off", "_total", F.explode(segs).alias("seg"))
    seg_from = F.greatest(F.lit(0), F.col("seg") * size - halo)
    seg_to = F.least(F.col("_total"), (F.col("seg") + 1) * size + halo)
    lo = F.greatest(F.col("_off"), seg_from)
    hi = F.least(F.col("_off") + F.col("_n"), seg_to)
    cut = pieces.where(short | (hi > lo)).select(
        *keys,
        "seg",
        "_total",
        "page",
        F.when(short, F.col("_t")).otherwise(F.slice("_t", (lo - F.col("_off") + 1).cast("int"), (hi - lo).cast("int"))).alias("_piece"),
    )
    grouped = cut.groupBy(*keys, "seg").agg(
        F.first("_total").alias("_total"),
        F.sort_array(F.collect_list(F.struct("page", "_piece"))).alias("_pieces"),
    ).select(*keys, "seg", "_total", F.flatten(F.col("_pieces._piece")).alias("tokens"))
    core_start = F.col("seg") * size
    start = F.greatest(F.lit(0), core_start - halo)
    total = F.coalesce("_total", F.size("tokens"))
    return grouped.select(
        *keys,
        F.col("seg").cast("int").alias("seg"),
        start.cast("int").alias("start"),
        (core_start - start + 1).cast("int").alias("core_from"),
        (F.least(total, core_start + size) - start).cast("int").alias("core_to"),
        "tokens",
    )

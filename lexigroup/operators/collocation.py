"""Collocation and co-occurrence: which words keep company with a target.

The targets (keywords, or families of words) are few: top-k times the number of
groups.  Their list goes to every task, which finds the windows of all targets in
its segments, and only ``(group, target, feature)`` partial counts are shuffled.
Counts outside the windows are obtained by subtraction from the group's own
feature counts, never by a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigroup.functions.stats import average_rank, chi2_signed
from lexigroup.operators.keyness import keyness
from lexigroup.operators.segments import SEGMENT_HALO, core_tokens
from lexigroup.operators.terms import ranked
from lexigroup.session import small_rows, stored

#: Segments whose windows are counted at a time.
_SEGMENTS_AT_ONCE = 500

#: Tokens, about, whose pairs are counted at a time.
_TOKENS_AT_ONCE = 1_000_000


def window_features(segs: DataFrame, targets: DataFrame, group_col: str, window: int, keep_hits: bool, by_document: bool) -> DataFrame:
    """How often each feature stands in the windows of each target: ``(group, target, feature, n)``.

    ``segs`` is a segment table (``operators.segments``) with a group column;
    ``targets`` has ``(group, target, words)``.  Only core positions count, each
    once for a target; hits in the halo still open windows into the core, so the
    counts are those of whole documents.  ``keep_hits`` says whether the hits
    belong to their windows.  ``n`` is a number of positions, or of documents
    with ``by_document``.  In the former case the row of a
    target without a feature has its hits.
    Counts are summed over many segments before they are shuffled.
    """
    if window > SEGMENT_HALO:
        raise ValueError(f"window must be at most the segment halo ({SEGMENT_HALO})")
    lists: dict[str, list] = {}
    for r in small_rows(targets.select(group_col, "target", "words"), 1_000_000):
        lists.setdefault(r[group_col], []).append((r["target"], r["words"]))
    lists.pop(None, None)
    rows = segs.where(F.col(group_col).isNotNull()).select(F.col(group_col).alias("grp"), "doc_id", "start", "core_from", "core_to", "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SEGMENTS_AT_ONCE):
                part = batch.slice(at, _SEGMENTS_AT_ONCE)
                for group in part["grp"].unique().to_pylist():
                    if group in lists:
                        yield from _count_windows(part.filter(pc.equal(part["grp"], group)), group, lists[group], window, keep_hits, by_document)

    found = rows.mapInArrow(count, "grp string, doc_id string, target string, feature string, n long")
    if by_document:
        # Documents with several segments come once for each; they count once.
        once = F.when(F.col("doc_id").isNull(), F.sum("n")).otherwise(F.lit(1))
        found = found.groupBy("grp", "target", "feature", "doc_id").agg(once.alias("n"))
    return found.groupBy(F.col("grp").alias(group_col), "target", "feature").agg(F.sum("n").alias("n"))


def _count_windows(
    rows: pa.RecordBatch, group: str, targets: list, window: int, keep_hits: bool, by_document: bool
) -> Iterator[pa.RecordBatch]:
    """The window features of some segments of one group; ``doc_id`` is set where a document has other segments."""
    tokens = rows["tokens"]
    size = tokens.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(size) - size
    coded = tokens.flatten().dictionary_encode()
    code, words = coded.indices.to_numpy(), coded.dictionary
    if not len(code):
        return
    number = {w: i for i, w in enumerate(words.to_pylist())}
    place = np.argsort(code, kind="stable")
    bound = np.searchsorted(code[place], np.arange(len(words) + 1))
    segment = np.repeat(np.arange(len(size)), size)
    core_from, core_to = (rows[c].to_numpy().astype(np.int64) for c in ("core_from", "core_to"))
    low, high = first + core_from - 1, first + core_to
    whole = (rows["start"].to_numpy() == 0) & (core_from == 1) & (core_to == size)
    around = np.arange(-window, window + 1)
    for target, its_words in targets:
        codes = {number[w] for w in its_words if w in number}
        if not codes:
            continue
        hits = np.sort(np.concatenate([place[bound[c]:bound[c + 1]] for c in codes]))
        home = segment[hits]
        near = hits[:, None] + around
        inside = np.unique(near[(near >= low[home][:, None]) & (near < high[home][:, None])])
        if not keep_hits:
            inside = np.setdiff1d(inside, hits, assume_unique=True)
        n_hits = int(((hits >= low[home]) & (hits < high[home])).sum())
        if by_document:
            pairs = np.unique(segment[inside] * len(words) + code[inside])
            at, seen = pairs // len(words), pairs % len(words)
            several = ~whole[at]
            used, times = np.unique(seen[~several], return_counts=True)
            owner, feature = np.concatenate([np.full(len(used), -1), at[several]]), np.concatenate([used, seen[several]])
            n = np.concatenate([times, np.ones(several.sum(), np.int64)])
        else:
            used, times = np.unique(code[inside], return_counts=True)
            owner, feature, n = np.full(len(used) + 1, -1), np.append(-1, used), np.append(n_hits, times)
        pick = lambda values, index: values.take(pa.array(index, pa.int64(), mask=index < 0))
        same = lambda value: pa.array([value] * len(n), pa.string())
        yield pa.RecordBatch.from_arrays(
            [same(group), pick(rows["doc_id"], owner), same(target), pick(words, feature), pa.array(n, pa.int64())],
            names=["grp", "doc_id", "target", "feature", "n"],
        )


def collocates(
    segs: DataFrame,
    targets: DataFrame,
    group_col: str = "label",
    window: int = 10,
    k: int = 10,
    min_count: int = 2,
) -> DataFrame:
    """Features over-represented near each target compared with the rest of its group's text.

    Inside is the union of positions within ``window`` of any hit, minus the
    hits; outside is every position in no window.  ``a`` is the inside count
    of a feature and ``b = group count - a``; totals are inside tokens and
    ``group tokens - inside - hits``.  Keeps ``a > min_count``, then the ``k``
    highest chi2 (ties by feature), ranked with average ranks.  ``segs`` is a
    segment table of lower-cased features with a group column.  Output:
    ``group, target, feature, chi2, n_inside, n_outside, rank, collocates``.
    """
    counts = stored(window_features(segs, targets, group_col, window, keep_hits=False, by_document=False), "windows")
    hits = F.col("feature").isNull()
    totals = counts.groupBy(group_col, "target").agg(
        F.sum(F.when(~hits, F.col("n")).otherwise(0)).alias("_in_total"), F.sum(F.when(hits, F.col("n")).otherwise(0)).alias("_hits_total")
    )
    a = counts.where(~hits & (F.col("n") > min_count)).withColumnRenamed("n", "a")
    counted = segs.select(group_col, F.explode(core_tokens()).alias("feature"))
    group_counts = counted.groupBy(group_col, "feature").agg(F.count("*").alias("_n_grp"))
    group_tokens = segs.groupBy(group_col).agg(
        F.sum(F.col("core_to") - F.col("core_from") + 1).alias("_grp_tokens")
    )
    joined = (
        a.join(group_counts, [group_col, "feature"], "inner")
        .join(totals, [group_col, "target"], "inner")
        .join(F.broadcast(group_tokens), group_col, "inner")
    )
    b = F.col("_n_grp") - F.col("a")
    out_total = F.col("_grp_tokens") - F.col("_in_total") - F.col("_hits_total")
    scored = joined.select(
        group_col,
        "target",
        "feature",
        chi2_signed(F.col("a"), b, F.col("_in_total") - F.col("a"), out_total - b).alias("chi2"),
        F.col("a").cast("long").alias("n_inside"),
        b.cast("long").alias("n_outside"),
    )
    return rank_collocates(scored, [group_col, "target"], k)


def rank_collocates(scored: DataFrame, by: list[str], k: int) -> DataFrame:
    """Top ``k`` by chi2 (ties by feature), average ranks, and the joined list."""
    top = ranked(scored, by, [F.col("chi2").desc_nulls_last(), F.col("feature").asc()], k, rank_col="_row")
    ties = top.groupBy(*by, "chi2").agg(F.count("*").alias("_ties"), F.min("_row").alias("_first"))
    with_rank = top.join(ties, [*by, "chi2"], "left").select(
        *[c for c in top.columns if c != "_row"],
        "_row",
        F.when(F.col("chi2").isNull(), F.col("_row").cast("double"))
        .otherwise(average_rank("_first", "_ties"))
        .alias("rank"),
    )
    lists = top.groupBy(*by).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_row", "feature"))), lambda s: s["feature"]), ", "
        ).alias("collocates")
    )
    return with_rank.join(lists, by, "left").drop("_row")


def contrast_collocates(
    segs: DataFrame,
    docs: DataFrame,
    words: list[str],
    group_col: str = "label",
    window: int = 10,
    k: int = 20,
) -> DataFrame:
    """Within each word's windows, what one group says that the other groups do not.

    Windows keep the keyword; weights are document presence inside the
    window (distinct features per document and word, across segments);
    each word is a slice of one keyness pass over groups.  ``docs`` lists
    the documents with their group, for group sizes.  Output: ``word,
    group, feature, chi2, n_target, n_reference, group_rel_freq,
    overall_rel_freq``.
    """
    spark = segs.sparkSession
    word_list = sorted({w.lower() for w in words})
    if not word_list:
        schema = (
            f"word string, {group_col} string, feature string, chi2 double, n_target bigint, "
            "n_reference bigint, group_rel_freq double, overall_rel_freq double"
        )
        return spark.createDataFrame([], schema)
    targets = docs.select(group_col).distinct().select(
        group_col,
        F.explode(F.array(*[F.struct(F.lit(w).alias("target"), F.array(F.lit(w)).alias("words")) for w in word_list])).alias("_t"),
    ).select(group_col, "_t.target", "_t.words")
    found = window_features(segs, targets, group_col, window, keep_hits=True, by_document=True)
    weights = stored(found.select(F.col("target").alias("word"), group_col, "feature", F.col("n").alias("a")), "windows")
    groups = weights.select("word", group_col).distinct()
    scores = keyness(weights, groups, group_col, within=["word"], with_p=False)
    top = ranked(scores, ["word", group_col], [F.col("chi2").desc_nulls_last(), F.col("feature").asc()], k)
    sizes = docs.groupBy(group_col).agg(F.count("*").alias("_docs"))
    all_docs = docs.agg(F.count("*")).scalar()
    return top.join(F.broadcast(sizes), group_col, "left").select(
        "word",
        group_col,
        "feature",
        "chi2",
        "n_target",
        "n_reference",
        F.try_divide(F.col("n_target") * 100.0, F.col("_docs").cast("double")).alias("group_rel_freq"),
        F.try_divide((F.col("n_target") + F.col("n_reference")) * 100.0, all_docs.cast("double")).alias(
            "overall_rel_freq"
        ),
    )


def window_pairs(segs: DataFrame, window: int = 10, probes: list[str] | None = None) -> DataFrame:
    """Counts of ordered feature pairs at distance 1..window within a document.

    ``segs`` is a segment table.  Each pair of positions counts once, in the
    segment whose core holds its first position, and is reported in both
    directions.  Pairs are counted over many segments, without their order,
    before they are shuffled.  With ``probes``, only pairs with one of these
    features are counted.
    """
    if window > SEGMENT_HALO:
        raise ValueError(f"window must be at most the segment halo ({SEGMENT_HALO})")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part_of = np.cumsum(batch["tokens"].value_lengths().to_numpy(zero_copy_only=False)) // _TOKENS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield _count_pairs(batch.slice(start, end - start), window, probes)

    found = segs.select("core_from", "core_to", "tokens").mapInArrow(count, "feature string, neighbour string, n long")
    pairs = found.groupBy("feature", "neighbour").agg(F.sum("n").alias("n"))
    row = lambda feature, neighbour, n: F.struct(F.col(feature).alias("feature"), F.col(neighbour).alias("neighbour"), n.alias("n"))
    both = F.array(row("feature", "neighbour", F.col("n")), row("neighbour", "feature", F.col("n")))
    itself = F.array(row("feature", "neighbour", F.col("n") * 2))
    return pairs.select(F.inline(F.when(F.col("feature") == F.col("neighbour"), itself).otherwise(both)))


def _count_pairs(rows: pa.RecordBatch, window: int, probes: list[str] | None) -> pa.RecordBatch:
    """How often two features stand at distance 1..window in some segments; ``feature`` is the first of both in binary order."""
    size = rows["tokens"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    coded = rows["tokens"].flatten().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    words = coded.dictionary.take(order)
    place = np.empty(len(words), np.int64)
    place[order.to_numpy()] = np.arange(len(words))
    code = place[coded.indices.to_numpy()]
    core_from, core_to = (rows[c].to_numpy().astype(np.int64) for c in ("core_from", "core_to"))
    in_core = np.maximum(0, core_to - core_from + 1)
    end = np.cumsum(size)
    first = np.repeat(end - size + core_from - 1 - np.cumsum(in_core) + in_core, in_core) + np.arange(in_core.sum())
    end = np.repeat(end, in_core)
    wanted = None if probes is None else pc.is_in(words, pa.array(probes, words.type)).to_numpy(zero_copy_only=False)
    keys = []
    for distance in range(1, window + 1):
        here = first[first + distance < end]
        one, two = code[here], code[here + distance]
        if wanted is not None:
            some = wanted[one] | wanted[two]
            one, two = one[some], two[some]
        keys.append(np.minimum(one, two) * len(words) + np.maximum(one, two))
    pairs, n = np.unique(np.concatenate(keys), return_counts=True)
    feature, neighbour = np.divmod(pairs, max(1, len(words)))
    return pa.RecordBatch.from_arrays([words.take(pa.array(feature)), words.take(pa.array(neighbour)), pa.array(n, pa.int64())], names=["feature", "neighbour", "n"])


def top_cooccurring(
    pairs: DataFrame, frequencies: DataFrame, probes: list[str], k: int = 10, min_count: int = 10
) -> DataFrame:
    """The ``k`` most common neighbours of each frequent-enough probe word.

    ``frequencies`` holds ``(feature, frequency)``; probe words themselves
    are never neighbours.  Ties by neighbour.
    """
    probe_set = [p.lower() for p in probes]
    kept = frequencies.where(F.col("feature").isin(probe_set) & (F.col("frequency") >= min_count)).select(
        F.col("feature").alias("probe")
    )
    cand = pairs.where(F.col("feature").isin(probe_set) & ~F.col("neighbour").isin(probe_set)).select(
        F.col("feature").alias("probe"), "neighbour", "n"
    )
    cand = cand.join(F.broadcast(kept), "probe", "left_semi")
    return ranked(cand, ["probe"], [F.col("n").desc(), F.col("neighbour").asc()], k).select(
        "probe", "rank", "neighbour", "n"
    )


def document_cooccurrence(counts: DataFrame, probes: list[str], k: int = 10) -> DataFrame:
    """Score ``sum over documents of n(probe) x n(feature)`` for non-probe features.

    ``counts`` is ``(doc_id, feature, n)``.  The counts of all probes in a
    document are one row, joined back on the document; the products are summed
    per feature for all probes at once, with partial aggregation.
    """
    probe_set = sorted({p.lower() for p in probes})
    is_probe = F.col("feature").isin(probe_set)
    of_probe = [F.sum(F.when(F.col("feature") == p, F.col("n")).otherwise(0)).alias(f"_p{i}") for i, p in enumerate(probe_set)]
    by_document = counts.where(is_probe).groupBy("doc_id").agg(*of_probe)
    sums = counts.where(~is_probe).join(by_document, "doc_id").groupBy("feature").agg(
        *(F.sum(F.col(f"_p{i}") * F.col("n")).alias(f"_p{i}") for i in range(len(probe_set)))
    )
    each = F.array(*(F.struct(F.lit(p).alias("probe"), F.col(f"_p{i}").cast("long").alias("score")) for i, p in enumerate(probe_set)))
    scored = sums.select("feature", F.inline(each)).where("score > 0")
    return ranked(scored, ["probe"], [F.col("score").desc(), F.col("feature").asc()], k).select(
        "probe", "rank", "feature", "score"
    )

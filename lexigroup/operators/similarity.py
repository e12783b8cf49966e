"""Similarity between groups, topics and documents.

Vectors are long ``(key, feature, value)`` tables.  Cosine similarity is a
join on the feature followed by ``sum(x * y)``; the full square of keys
(self-pairs and pairs sharing nothing, which score 0) comes from the key
list, which is a bounded dimension (groups or topics) checked by a guard.
Complete-linkage clustering then runs on that small square on the driver.
Document pairs are restricted to a blocking key (same collection and
author), never all pairs of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.session import small_rows

# Author names that do not identify one author, so never pair documents.
ANONYMOUS_AUTHORS = ["Name withheld", "Confidential"]

MAX_LINKAGE_KEYS = 5_000


def cosine_matrix(vectors: DataFrame, key: str, keys: list) -> DataFrame:
    """Cosine for every ordered pair of ``keys``: ``(left, right, cosine)``.

    0 when two keys share no feature, NULL when a norm is 0.
    """
    v = vectors.select(F.col(key).alias("_k"), "feature", F.col("value").cast("double").alias("_v"))
    norms = v.groupBy("_k").agg(F.sqrt(F.sum(F.col("_v") * F.col("_v"))).alias("_norm"))
    left = v.select(F.col("_k").alias("left"), "feature", F.col("_v").alias("_x"))
    right = v.select(F.col("_k").alias("right"), "feature", F.col("_v").alias("_y"))
    dots = left.join(right, "feature").groupBy("left", "right").agg(F.sum(F.col("_x") * F.col("_y")).alias("_dot"))
    lit_keys = F.array(*[F.lit(k) for k in keys])
    grid = v.sparkSession.range(1).select(F.explode(lit_keys).alias("left")).select(
        "left", F.explode(lit_keys).alias("right")
    )
    nl = norms.select(F.col("_k").alias("left"), F.col("_norm").alias("_nl"))
    nr = norms.select(F.col("_k").alias("right"), F.col("_norm").alias("_nr"))
    out = (
        grid.join(dots, ["left", "right"], "left")
        .join(F.broadcast(nl), "left", "left")
        .join(F.broadcast(nr), "right", "left")
    )
    denom = F.col("_nl") * F.col("_nr")
    cosine = F.when(denom > 0, F.coalesce(F.col("_dot"), F.lit(0.0)) / denom)
    return out.select("left", "right", cosine.alias("cosine"))


def complete_linkage(keys: list, dist: np.ndarray):
    """Agglomerative complete-linkage merges over a small distance matrix.

    Returns the leaf order (a list of keys) and the merge history as a
    list of member sets after each merge.  Ties merge the pair whose
    smallest members come first.
    """
    n = len(keys)
    clusters: dict[int, list[int]] = {i: [i] for i in range(n)}
    order: dict[int, list[int]] = {i: [i] for i in range(n)}
    d = {(i, j): float(dist[i, j]) for i in range(n) for j in range(n) if i < j}
    history = []
    next_id = n
    while len(clusters) > 1:
        best = None
        ids = sorted(clusters, key=lambda c: min(clusters[c]))
        for ai, a in enumerate(ids):
            for b in ids[ai + 1:]:
                da = d[(min(a, b), max(a, b))]
                cand = (da, min(clusters[a]), min(clusters[b]))
                if best is None or cand < best[0]:
                    best = (cand, a, b)
        _, a, b = best
        members = clusters.pop(a) + clusters.pop(b)
        merged_order = order.pop(a) + order.pop(b)
        for c in clusters:
            dc = max(d[(min(a, c), max(a, c))], d[(min(b, c), max(b, c))])
            d[(min(next_id, c), max(next_id, c))] = dc
        clusters[next_id] = members
        order[next_id] = merged_order
        history.append(sorted(members))
        next_id += 1
    leaves = next(iter(order.values())) if order else []
    return [keys[i] for i in leaves], history


def cut_tree(n: int, history: list[list[int]], n_clusters: int) -> list[int]:
    """Cluster number of each item after stopping at ``n_clusters``.

    Clusters are numbered 1.. in order of their smallest member.
    """
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in history[: max(0, n - n_clusters)]:
        root = find(members[0])
        for m in members[1:]:
            parent[find(m)] = root
    roots = {}
    for i in range(n):
        roots.setdefault(find(i), i)
    smallest = sorted(roots.values())
    number = {find(s): rank + 1 for rank, s in enumerate(smallest)}
    return [number[find(i)] for i in range(n)]


def linkage_inputs(cos: DataFrame, keys: list) -> np.ndarray:
    """The ``1 - cosine`` matrix of a bounded key set, gathered with a guard."""
    if len(keys) > MAX_LINKAGE_KEYS:
        raise ValueError(f"complete linkage is limited to {MAX_LINKAGE_KEYS} keys")
    index = {k: i for i, k in enumerate(keys)}
    dist = np.zeros((len(keys), len(keys)))
    for r in small_rows(cos, MAX_LINKAGE_KEYS * MAX_LINKAGE_KEYS):
        c = r["cosine"]
        dist[index[r["left"]], index[r["right"]]] = 1.0 - (c if c is not None else 0.0)
    return dist


def lookup(mapping: dict, key_col) -> Column:
    """A literal map lookup for a small mapping computed on the driver."""
    entries = []
    for k, v in mapping.items():
        entries += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*entries), key_col)


def _named(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("author_normalised").isNotNull() & ~F.col("author_normalised").isin(ANONYMOUS_AUTHORS))


def same_author_pairs(docs: DataFrame) -> DataFrame:
    """Ordered pairs of distinct documents with the same collection and author.

    Anonymous authors never pair.  The blocking key keeps the join to
    documents that can be repeats of each other.
    """
    named = _named(docs)
    l_ = named.select("collection", "author_normalised", F.col("doc_id").alias("left_doc"))
    r_ = named.select("collection", "author_normalised", F.col("doc_id").alias("right_doc"))
    return l_.join(r_, ["collection", "author_normalised"]).where(F.col("left_doc") != F.col("right_doc")).select(
        "left_doc", "right_doc"
    )


def same_author_blocks(docs: DataFrame, tile: int = 128) -> DataFrame:
    """The pairs of ``same_author_pairs`` as groups: ``(block, one, two, side, doc_id)``.

    The documents of a collection and author are dealt into tiles of about
    ``tile``; a group holds two tiles, or one (``one = two``).  A document comes
    once for each tile of its author, not once for each document.
    """
    named = _named(docs)
    key = ["collection", "author_normalised"]
    sizes = named.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    tiles = F.ceil(F.col("_n") / tile)
    dealt = named.join(sizes, key).select(
        F.struct(*key).alias("block"), "doc_id", F.pmod(F.xxhash64("doc_id"), tiles).alias("side"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("_other")
    )
    return dealt.select("block", F.least("side", "_other").alias("one"), F.greatest("side", "_other").alias("two"), "side", "doc_id")


def compare_documents(blocks: DataFrame, weights: DataFrame) -> DataFrame:
    """Jaccard and cosine of all ordered pairs of distinct documents in each group of ``same_author_blocks``.

    ``weights`` is ``(doc_id, feature, weight)``.  Jaccard counts features of any
    weight and is null if neither document has one; the cosine is 0 without a
    shared feature and null if a norm is 0.
    """
    vectors = weights.groupBy("doc_id").agg(F.collect_list(F.struct("feature", "weight")).alias("_v"))
    rows = blocks.join(vectors, "doc_id", "left").select(
        "block", "one", "two", "side", "doc_id", F.col("_v.feature").alias("features"), F.col("_v.weight").alias("weights")
    )
    return rows.groupBy("block", "one", "two").applyInArrow(_compare_group, "left_doc string, right_doc string, jaccard double, cosine double")


def _compare_group(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    ids = group["doc_id"].to_numpy()
    n = len(ids)
    features = group["features"].combine_chunks()
    lengths = features.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    coded = features.flatten().dictionary_encode()
    column, row = coded.indices.to_numpy(), np.repeat(np.arange(n), lengths)
    value = group["weights"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    dot, common = np.zeros((n, n)), np.zeros((n, n))
    # Few features at a time, so that memory doesn't grow with the vocabulary.
    step = max(1, 2_000_000 // n)
    for start in range(0, len(coded.dictionary), step):
        here = (column >= start) & (column < start + step)
        at = row[here], column[here] - start
        part = np.zeros((n, min(step, len(coded.dictionary) - start)))
        part[at] = value[here]
        dot += part @ part.T
        part[at] = 1.0
        common += part @ part.T
    norm = np.sqrt(np.diag(dot))
    side = group["side"].to_numpy()
    wanted = ids[:, None] != ids[None, :]
    if group["one"][0] != group["two"][0]:
        wanted &= side[:, None] != side[None, :]
    left, right = np.nonzero(wanted)
    either = lengths[left] + lengths[right] - common[left, right]
    scale = norm[left] * norm[right]
    ratio = lambda a, b: pa.array(np.divide(a, b, out=np.zeros(len(b)), where=b > 0), mask=~(b > 0))
    return pa.table(
        {
            "left_doc": pa.array(ids[left], pa.string()),
            "right_doc": pa.array(ids[right], pa.string()),
            "jaccard": ratio(common[left, right], either),
            "cosine": ratio(dot[left, right], scale),
        }
    )


def jensen_shannon(p, q) -> Column:
    """Base-2 Jensen-Shannon divergence of two equal-length distributions; 0 log 0 = 0."""

    def kl_term(x, m):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    terms = F.zip_with(
        p, q, lambda x, y: 0.5 * kl_term(x, (x + y) / 2.0) + 0.5 * kl_term(y, (x + y) / 2.0)
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)

"""Near-duplicate embeddings by tiles of quantised products.

Vectors are compared block against block.  Each vector is scaled to integers
of eight bits; the length of what rounding left out bounds how far the cosine
of two quantised vectors can be off, so only pairs that may reach the
threshold are computed again in double precision.  Equal vectors are compared
once, and a tile returns link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigroup.llm.components import connected_components
from lexigroup.llm.storage import hash_pair, written

STRIP = 512


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the scale of each vector, and the length of its rounding error.

    The integers are held as floats: sums of their products are exact up to
    1,040 dimensions in single precision, and the product runs at full speed.
    """
    scale = np.abs(unit).max(axis=1) / 127
    levels = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - levels * scale[:, None], axis=1) + 1e-12
    return levels.astype(np.float32 if unit.shape[1] <= 1040 else np.float64), scale, error


def link_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees in ``root`` that the pairs (a, b) connect; the smallest index becomes the root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def tile_links(left: np.ndarray, right: np.ndarray, left_copies: np.ndarray, right_copies: np.ndarray, threshold: float, same: bool):
    """Links between two blocks of vectors.

    Returns the number of linked vectors for each vector of both blocks, and
    for each the root of its tree, as an index into both blocks in a row.
    With ``same`` the blocks are one and the same.
    """
    unit_l, unit_r = (v / np.linalg.norm(v, axis=1)[:, None] for v in (left, right))
    levels_l, scale_l, error_l = quantise(unit_l)
    levels_r, scale_r, error_r = quantise(unit_r)
    shift = 0 if same else len(left)
    links, root = np.zeros(shift + len(right), np.int64), np.arange(shift + len(right))
    most = error_r.max()
    for low in range(0, len(left), STRIP):
        part = slice(low, low + STRIP)
        # |cos - quantised| <= e_l + e_r + e_l e_r; the row's bound takes the largest e_r and scale.
        bound = threshold - error_l[part] - most - error_l[part] * most
        least = (bound / scale_l[part] / np.where(bound > 0, scale_r.max(), scale_r.min())).astype(levels_l.dtype)
        product = levels_l[part] @ levels_r.T
        i, j = np.nonzero(product >= np.nextafter(least, -np.inf)[:, None])
        rough = product[i, j] * scale_l[part][i] * scale_r[j]
        i += low
        off = error_l[i] + error_r[j] + error_l[i] * error_r[j]
        near = rough + off >= threshold
        i, j, sure = i[near], j[near], (rough - off >= threshold)[near]
        again = np.flatnonzero(~sure)
        for k in range(0, len(again), 65536):
            some = again[k : k + 65536]
            sure[some] = np.einsum("ij,ij->i", unit_l[i[some]], unit_r[j[some]]) >= threshold
        linked = sure & (i != j) if same else sure
        i, j = i[linked], j[linked]
        links += np.bincount(i, right_copies[j], len(links)).astype(np.int64)
        if not same:
            links += np.bincount(j + shift, left_copies[i], len(links)).astype(np.int64)
        link_roots(root, i, j + shift)
    return links, root


def near_vectors(vectors: DataFrame, threshold: float = 0.95, block: int = 4096) -> DataFrame:
    """For each row of ``vectors`` its number of links and its component.

    ``vectors`` needs an integer ``vec_id`` and ``embedding``, an array of
    floats.  Two vectors of equal dimension are linked if their cosine is at
    least ``threshold``, which must be above 0.  Null, empty and zero vectors,
    those with null or non-finite components and rows without an id are linked
    with nothing.  Repeated rows are vectors of their own.  Returns vec_id,
    n_links, component_id (the smallest id reachable by links) and kept.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    h1, h2 = hash_pair(F.col("embedding"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.select("vec_id", "embedding", usable.alias("usable"), h1.alias("h1"), h2.alias("h2"))
    distinct = written(
        rows.where("usable").groupBy("h1", "h2")
        .agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    blocks = max(1, math.ceil(distinct.count() / block))
    own = F.pmod("h1", F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = distinct.select("node", "copies", "embedding", F.size("embedding").alias("size"), own.alias("own"), other.alias("other")).select(
        "node", "copies", "embedding", "size", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def compare(table: pa.Table) -> pa.Table:
        node, copies, own = (table.column(n).to_numpy() for n in ("node", "copies", "own"))
        data = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
        both = first if low == high else np.concatenate([first, second])
        if len(first) and len(second):
            links, root = tile_links(data[first], data[second], copies[first], copies[second], threshold, low == high)
        else:
            links, root = np.zeros(len(both), np.int64), np.arange(len(both))
        found = links > 0
        return pa.table({"node": node[both][found], "links": links[found], "root": node[both][root[found]]})

    links = written(tiles.groupBy("low", "high", "size").applyInArrow(compare, "node long, links long, root long"), "vector-links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.select("node", "h1", "h2", "copies", "first_id").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(names, "component").select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = rows.drop("embedding").join(known, ["h1", "h2"], "left")
    linked = F.col("usable")
    component = F.when(linked, F.col("component_id")).otherwise(F.col("vec_id"))
    return joined.select(
        "vec_id",
        F.when(linked, F.col("n_links")).otherwise(F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )

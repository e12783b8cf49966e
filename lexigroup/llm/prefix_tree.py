"""The tree of all conversation beginnings, and what sharing them saves.

Conversations are sorted by the digests of their turns, so that those with a
common beginning stand side by side.  The longest common prefixes (LCPs) of
neighbours are kept in a sparse table, which gives the minimum of any range at
once.  Every prefix searches the left and right end of its interval of members
by halving steps in that table, independently of all others.

Tasks treat their sorted rows in stretches of bounded size.  A prefix whose
interval touches an end of its stretch may go on in the next one; such
prefixes are few, and their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lexigroup.llm.storage import written
from lexigroup.session import broadcast_if_small

DIGEST = 16
#: Turns that a task holds at once; a single longer conversation is held whole.
STRETCH = 1 << 19
NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``turns``, its (turn, digest, size) in order.

    A null turn number comes first; equal numbers are ordered by digest.  The
    digest stands for role and text, the size is that of the text in UTF-8.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    named = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("t")
    )
    return named.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each sequence once, with its copies, the smallest of their ids and the digest of all of them.

    Ids are first joined in ranges of 65,536; the ranges of one sequence then
    pass through a task in order, which holds one of them at a time.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    ranges = (
        sequences.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
        .groupBy(F.md5("path").alias("key"), F.shiftright("conv_id", 16).alias("range"))
        .agg(
            F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"),
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        )
    )

    def add_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found, digest = None, None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] != last:
                    if found:
                        done.append(found | {"ids_sha256": digest.hexdigest()})
                    last, digest = row["key"], hashlib.sha256(row["ids"].encode())
                    found = {c: row[c] for c in ("path", "sizes", "n", "conv_id")}
                else:
                    digest.update(b"," + row["ids"].encode())
                    found["n"] += row["n"]
                    found["conv_id"] = min(found["conv_id"], row["conv_id"])
            if done:
                yield pa.RecordBatch.from_pylist(done, SEQUENCE)
        if found:
            yield pa.RecordBatch.from_pylist([found | {"ids_sha256": digest.hexdigest()}], SEQUENCE)

    ordered = ranges.repartition("key").sortWithinPartitions("key", "range")
    return ordered.mapInArrow(add_ranges, "path binary, sizes array<int>, n long, conv_id long, ids_sha256 string")


SEQUENCE = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ids_sha256", pa.string())])

NODE = pa.schema([
    ("block", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("starts", pa.bool_()), ("stops", pa.bool_()), ("before", pa.int64()),
    ("first", pa.binary()), ("first_bytes", pa.list_(pa.int64())), ("last", pa.binary()),
])
NODE_COLUMNS = (
    "block long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, starts boolean, stops boolean, before long, first binary, "
    "first_bytes array<long>, last binary"
)


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the minimum of ``values[i : i + 2**k]``."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def right_ends(minima: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last row that shares its first ``depth`` turns with row ``at``."""
    end, n = at.copy(), len(minima[0])
    for k in range(len(minima) - 1, -1, -1):
        inside = end + (1 << k) < n
        fits = inside & (minima[k][np.where(inside, end + 1, 0)] >= depth)
        end[fits] += 1 << k
    return end


def left_ends(minima: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first row that shares its first ``depth`` turns with row ``at``."""
    end = at.copy()
    for k in range(len(minima) - 1, -1, -1):
        inside = end - (1 << k) >= 0
        fits = inside & (minima[k][np.where(inside, end - (1 << k) + 1, 0)] >= depth)
        end[fits] -= 1 << k
    return end


def neighbour_prefixes(digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row above; -1 for the first row, which has none."""
    common = np.minimum(sizes[1:], sizes[:-1])
    which = np.repeat(np.arange(len(common)), common)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(common) - common, common)
    differs = (digests[starts[which] + nth] != digests[starts[which + 1] + nth]).any(axis=1)
    found = common.copy()
    np.minimum.at(found, which[differs], nth[differs])
    return np.concatenate([[-1], found])


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest for each prefix of a path, the empty one included."""
    digest, keys = hashlib.md5(), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(digest.copy().digest())
        digest.update(path[at : at + DIGEST])
    return keys


def stretch_nodes(rows: pa.Table, block: int) -> pa.Table:
    """The nodes of the tree of one stretch of sorted sequences.

    Nodes at the ends of the stretch have a ``key``, under which their parts in
    other stretches are found, and the root also has the first and last path.
    """
    paths, last_sizes = rows.column("path").to_pylist(), rows.column("sizes").combine_chunks()
    m, lengths = len(paths), np.array([len(p) // DIGEST for p in paths], np.int64)
    starts = np.cumsum(lengths) - lengths
    digests = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    running = np.concatenate([[0], np.cumsum(last_sizes.flatten().to_numpy(zero_copy_only=False).astype(np.int64))])
    n, first_ids = (rows.column(c).to_numpy() for c in ("n", "conv_id"))
    lcp = neighbour_prefixes(digests, starts, lengths)
    minima = range_minima(lcp)

    # Each row brings in the prefixes that it doesn't share with the row above.
    brought = lengths - lcp
    node_starts = np.cumsum(brought) - brought
    row = np.repeat(np.arange(m), brought)
    depth = np.arange(len(row)) - node_starts[row] + lcp[row] + 1
    end = right_ends(minima, row, depth)
    parent_row = left_ends(minima, row, depth - 1)
    parent = np.where(depth > 0, node_starts[parent_row] + depth - 1 - lcp[parent_row] - 1, -1)

    def summed(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end + 1] - total[row]

    total = running[starts + lengths] - running[starts]
    before = running[starts[row] + np.maximum(depth - 1, 0)] - running[starts[row]]
    members = summed(n)
    new = total - (running[starts + np.maximum(lcp, 0)] - running[starts])
    distinct = summed(new) - new[row] + total[row] - before
    ids = range_minima(first_ids)
    level = np.frexp(end - row + 1)[1] - 1
    smallest = np.empty(len(row), np.int64)
    for k, values in enumerate(ids):
        here = level == k
        smallest[here] = np.minimum(values[row[here]], values[end[here] + 1 - (1 << k)])
    leaf = np.concatenate([lcp[1:] < lengths[:-1], [True]])
    own_digests = np.array(rows.column("ids_sha256").to_pylist(), object)

    open_left, open_right = row == 0, end == m - 1
    keys, first, first_bytes, last = (np.full(len(row), None, object) for _ in range(4))
    first_keys, last_keys = prefix_keys(paths[0]), prefix_keys(paths[-1])
    for at in np.flatnonzero(open_left | open_right).tolist():
        keys[at] = (first_keys if open_left[at] else last_keys)[depth[at]]
    parent_keys = np.where(parent >= 0, keys[parent], None)
    first[0], last[0] = paths[0], paths[-1]
    first_bytes[0] = (running[: lengths[0] + 1] - running[0]).tolist()
    columns = [
        np.full(len(row), block), keys, parent_keys, smallest, depth,
        pa.array(smallest[parent], mask=parent < 0), members, np.bincount(parent[parent >= 0], minlength=len(row)), summed(leaf),
        summed(n * total) - members * before - distinct, np.where(depth == lengths[row], own_digests[row], None),
        open_left, open_right, before, first, first_bytes, last,
    ]
    return pa.table([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, NODE.types)], schema=NODE)


@F.udf(IntegerType())
def common_turns(a, b):
    """How many first turns two paths share; -1 if there is only one path."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * DIGEST] == b[: middle * DIGEST] else (low, middle - 1)
    return low


def joined_parts(nodes: DataFrame) -> DataFrame:
    """The nodes that have a key, with their parts in different stretches added up.

    A part counts what its stretch shares with the stretch before once more,
    and takes its last sequence for a leaf also if the next one continues it.
    There is one row per stretch, so their order is a small window.
    """
    order = Window.orderBy("block")
    ends = nodes.where("first is not null").select(
        "block", "first_bytes", F.length("last").alias("size"),
        common_turns(F.lag("last").over(order), "first").alias("shared"), common_turns("last", F.lead("first").over(order)).alias("next"),
    ).select("block", "shared", F.get("first_bytes", F.col("shared")).alias("shared_bytes"), (F.col("next") * DIGEST == F.col("size")).alias("goes_on"))
    again = F.col("starts") & (F.col("depth") <= F.col("shared"))
    parts = nodes.where("key is not null").join(broadcast_if_small(nodes.sparkSession, ends), "block")
    return parts.groupBy("key").agg(
        F.first("parent_key", ignorenulls=True).alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - (again & (F.col("depth") < F.col("shared"))).cast("long")).alias("n_children"),
        F.sum(F.col("n_leaves") - (F.col("stops") & F.col("goes_on")).cast("long")).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.when(again, F.col("shared_bytes") - F.col("before")).otherwise(0)).alias("saved_tokens"),
        F.max("ends_sha256").alias("ends_sha256"),
    )


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations.

    ``sequences`` has a conv_id and ``turns`` as ``turn_sequences`` returns
    them; a conversation may have no turns and is then a member of the root
    only.  A node is named by its depth and the smallest conversation that
    begins with it.  Returns

    * conv_id, depth, parent_conv_id: the node and its parent (null for the root),
    * n_convs, n_children, n_leaves: conversations that begin with it, next
      turns, and nodes without a next turn in its subtree,
    * saved_tokens: text bytes that sharing saves in the subtree,
    * ends_sha256: digest of the ids of the conversations that end here.

    An empty table has no nodes.
    """
    sorted_paths = written(distinct_sequences(sequences), "sequences").repartitionByRange("path").sortWithinPartitions("path")
    numbered = sorted_paths.withColumn("task", F.spark_partition_id())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, nth = [], 0, 0

        def nodes() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            yield from stretch_nodes(rows, (rows.column("task")[0].as_py() << 32) + nth).to_batches(1 << 16)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                turns += len(batch.column("sizes").flatten())
            if turns > STRETCH:
                yield from nodes()
                held, turns, nth = [], 0, nth + 1
        if held:
            yield from nodes()

    nodes = written(numbered.mapInArrow(build, NODE_COLUMNS), "prefix-nodes")
    joined = written(joined_parts(nodes), "open-prefixes")
    parents = broadcast_if_small(nodes.sparkSession, joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("joined_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("key is null")
    hung = inner.where("parent_key is not null").drop("parent_conv_id").unionByName(joined, allowMissingColumns=True)
    found = hung.join(parents, "parent_key", "left").withColumnRenamed("joined_id", "parent_conv_id")
    return inner.where("parent_key is null").select(*columns).unionByName(found.select(*columns)).fillna({"ends_sha256": NO_IDS})

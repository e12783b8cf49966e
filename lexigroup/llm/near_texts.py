"""Texts with nearly equal sets of word shingles, by an exact Jaccard join.

Two texts can only reach the threshold if they share a token among the first
few of each under any one order of all tokens.  The join looks for partners
under the order that puts rare tokens first, and drops every pair that shares
no early token under one of two other orders, before it compares whole sets.

Long texts take part with a sample of their tokens, those with small hashes.
The sample rate is so high that a text has too few of them for the argument
above with a chance below 1e-16.  Equal sets are joined once.  Groups of many
near copies don't give all pairs: each text is first compared with the most
typical one it shares a token with, and afterwards only with texts that are
not in its component yet.  Where many texts still share a token, whole sets
tell more than samples: a text with many shingles of its own has few others
through which it can find a partner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lexigroup.llm.components import connected_components
from lexigroup.llm.shingles import mix, shingle_sets
from lexigroup.llm.storage import written
from lexigroup.session import broadcast_if_small

#: Set sizes at which lower sample rates begin.
STEPS = (0, 110, 400, 1400, 5000)
ORDERS = 2
#: Sets that may share a token before their whole sets are used to pair them.
CROWD = 50
#: Numbers of 64 bits in the bit map of a set; it tells sets of up to about 2,000 tokens apart.
MAP_WORDS = 64


def sample_rate(size: int, unshared: float) -> float:
    """Least rate at which a share ``unshared`` of ``size`` tokens fills the sample with a chance below 1e-16."""
    if not size:
        return 1.0
    low, high = unshared, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        distance = unshared * math.log(unshared / rate) + (1 - unshared) * math.log((1 - unshared) / (1 - rate))
        low, high = (rate, high) if distance * size < 37 else (low, rate)
    return high


class Sampler:
    """Chooses the tokens with which a set takes part in the join."""

    def __init__(self, percent: int):
        self.percent = percent
        self.levels = []
        for k, low in enumerate(STEPS):
            above = STEPS[k + 1] * 100 / percent if k + 1 < len(STEPS) else math.inf
            rate = sample_rate(low, 1 - percent / 100)
            self.levels.append((low, above, np.uint64(min(2**64 - 1, int(rate * 2**64))), mix(np.array([k], np.uint64))))

    def sizes(self, shingles: np.ndarray) -> list[tuple[int, int]]:
        """(level, number of tokens) for each level at which a set of this size takes part."""
        size = len(shingles)
        return [
            (k, int(np.searchsorted(shingles, limit, "right")))
            for k, (low, above, limit, _) in enumerate(self.levels)
            if size and low <= size <= above
        ]

    def tokens(self, shingles: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(level, tokens, marks); bit k of a mark says that the token is early under order k."""
        size, found = len(shingles), []
        early = size - -(-size * self.percent // 100) + 1
        for k, n in self.sizes(shingles):
            chosen = mix(shingles[:n] ^ self.levels[k][3])
            marks = np.zeros(len(chosen), np.int8)
            for order in range(ORDERS):
                ranks = mix(chosen + np.uint64(order + 1))
                marks[np.argpartition(ranks, early - 1)[:early] if early < len(ranks) else slice(None)] |= 1 << order
            found.append((k, chosen, marks))
        return found


SETS = "doc_id long, node long, n_shingles long, samples array<struct<level:int,size:int>>"
SIZES = pa.list_(pa.struct([("level", pa.int32()), ("size", pa.int32())]))
SAMPLES = "node long, level int, tokens array<struct<token:bigint,mark:tinyint>>"


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set, equal for equal sets."""
    return int(mix(mix(shingles).sum(keepdims=True) ^ np.uint64(len(shingles))).view(np.int64)[0])


def named_sets(documents: DataFrame, percent: int) -> DataFrame:
    """Name and size of each text's set, and the sizes of its samples."""

    def name_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(percent)
        for batch in batches:
            found = [(set_name(s), len(s), [{"level": k, "size": n} for k, n in sampler.sizes(s)]) for s in shingle_sets(batch.column("text"))]
            nodes, sizes, samples = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(samples, SIZES)],
                names=["doc_id", "node", "n_shingles", "samples"],
            )

    return documents.mapInArrow(name_texts, SETS)


def sampled_sets(documents: DataFrame, percent: int) -> DataFrame:
    """The sampled tokens of each text that has an id; a task gives those of equal sets once.

    They are many, so they are hashed from the texts once more instead of being
    written with the names.
    """
    token = pa.struct([("token", pa.int64()), ("mark", pa.int8())])

    def sample_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, seen = Sampler(percent), set()
        for batch in batches:
            nodes, levels, tokens, marks = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                node = set_name(shingles)
                if node not in seen:
                    seen.add(node)
                    for k, chosen, early in sampler.tokens(shingles):
                        nodes.append(node)
                        levels.append(k)
                        tokens.append(chosen.view(np.int64))
                        marks.append(early)
            if nodes:
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(tokens)), pa.array(np.concatenate(marks))], fields=list(token))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(levels, pa.int32()), pa.ListArray.from_arrays(ends, pairs)], names=["node", "level", "tokens"]
                )

    return documents.where("doc_id is not null").select("text").mapInArrow(sample_texts, SAMPLES)


def whole_sets(documents: DataFrame) -> DataFrame:
    """Name and whole set of each text."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_name(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["node", "shingles"],
            )

    return documents.select("text").mapInArrow(hash_texts, "node long, shingles array<long>")


@F.arrow_udf(LongType())
def text_name(texts: pa.Array) -> pa.Array:
    """Name of the set of each text, null if it has no words."""
    return pa.array([set_name(s) if len(s) else None for s in shingle_sets(texts)], pa.int64())


def early_tokens(samples: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What may bring a set together with a partner: (tokens, facts).

    ``tokens`` has a row for each set and early token, ``facts`` one for each
    set.  A set with samples at two levels may have partners at one of them
    only, so ``facts`` has the least number of own tokens of any level.  Tokens of a single set come first in the order and pair nothing, so
    a set with many of its own has few tokens left here, or none.
    """
    tokens = samples.select("node", "level", F.explode("tokens").alias("t")).select("level", "t.token", "node", "t.mark")
    shared = (
        tokens.repartition("token").dropDuplicates(["token", "node"])
        .withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("token")))
        .where("sets > 1")
    )
    known = shared.groupBy("node", "level").agg(
        F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("tokens"),
        *(F.collect_list(F.when(F.col("mark").bitwiseAND(1 << k) != 0, F.col("token"))).alias(f"order{k}") for k in range(ORDERS)),
    )
    sizes = sets.select("node", "n_shingles", F.explode("samples").alias("s")).select("node", "n_shingles", "s.level", "s.size").dropDuplicates(["node", "level"])
    early = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    found = written(
        known.join(sizes, ["node", "level"])
        .withColumn("own", F.col("size") - F.size("tokens"))
        .withColumn("left", (early - F.col("own")).cast("int"))
        .where("left > 0")
        .withColumn("tokens", F.transform(F.slice("tokens", F.lit(1), F.col("left")), lambda t: t["token"])),
        "early-tokens",
    )
    facts = found.groupBy("node", "n_shingles").agg(
        F.min("own").alias("own"), *(F.flatten(F.collect_list(f"order{k}")).alias(f"order{k}") for k in range(ORDERS))
    )
    return found.select("node", "n_shingles", "own", F.explode("tokens").alias("token")), facts


def sizes_fit(a: str, b: str, percent: int) -> Column:
    """Whether two sets can reach the threshold, given their sizes and the tokens that no other set has."""
    size = [F.col(f"{x}.n_shingles") for x in (a, b)]
    common = F.least(*(n - F.col(f"{x}.own") for n, x in zip(size, (a, b))))
    return (100 + percent) * common >= percent * (size[0] + size[1])


def filtered_pairs(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that also share an early token under each of the other orders."""
    x, y = facts.alias("x"), facts.alias("y")
    fits = sizes_fit("x", "y", percent)
    for k in range(ORDERS):
        fits &= F.arrays_overlap(f"x.order{k}", f"y.order{k}")
    return pairs.join(x, F.col("x.node") == F.col("a")).join(y, F.col("y.node") == F.col("b")).where(fits).select("a", "b")


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets reach the threshold."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(one, "a").join(two, "b")
        .where((100 + percent) * common >= percent * (F.size("set_a") + F.size("set_b")))
        .select("a", "b")
    )


def node_pairs(joined: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of nodes that two joined sides x and y bring together."""
    return joined.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


@F.arrow_udf(ArrayType(LongType()))
def bit_maps(sets: pa.Array) -> pa.Array:
    """For each set ``MAP_WORDS`` numbers with one bit for each token; tokens may share a bit."""
    found = np.zeros((len(sets), MAP_WORDS * 64), np.uint8)
    tokens = sets.flatten().to_numpy().view(np.uint64)
    found[np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy())), mix(tokens) % np.uint64(MAP_WORDS * 64)] = 1
    words = np.packbits(found, axis=1).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(0, len(sets) * MAP_WORDS + 1, MAP_WORDS, dtype=np.int32), words.ravel())


def crowded_pairs(nodes: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, component) from two components that may reach the threshold.

    Tokens that few sets have come first.  The smaller set of a linked pair has
    2 percent / (100 + percent) of its own size in common with the other, the
    larger one ``percent``, so one of few first tokens of the smaller is also
    among the first of the larger.  Of sets of one size, the one with more
    tokens of its own counts as the smaller.  Sets that meet are compared by
    their bit maps before they become a pair, so that a large group of texts
    just below the threshold gives few pairs.
    """
    tokens = whole.join(nodes, "node").select("node", "component", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("token"))
    shared = tokens.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("sets > 1")
    known = shared.groupBy("node", "component", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("tokens"))
    size, own = F.col("n_shingles"), F.col("n_shingles") - F.size("tokens")
    maps = whole.join(nodes.select("node"), "node").select("node", bit_maps("shingles").alias("map"))
    first = written(
        known.join(maps, "node").select(
            "node", "component", "n_shingles", "map", own.alias("own"), F.struct(size, -own, "node").alias("place"),
            (size - F.ceil(size * 2 * percent / (100 + percent)) + 1 - own).alias("few"),
            F.posexplode(F.slice("tokens", F.lit(1), F.greatest(F.lit(0), size - F.ceil(size * percent / 100) + 1 - own).cast("int"))).alias("nth", "t"),
        ).withColumn("token", F.col("t.token")).drop("t"),
        "crowded-tokens",
    )
    x, y = first.where("nth < few").alias("x"), first.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("x.place") < F.col("y.place"))
    # If this is the first token that both have, all others come after it in both.
    common = F.least(*(F.col(f"{s}.n_shingles") - F.col(f"{s}.own") - F.col(f"{s}.nth") for s in ("x", "y")))
    least = percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    # Each bit that only x has stands for a token at least that y lacks.
    missing = F.aggregate(F.zip_with("x.map", "y.map", lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b)))), F.lit(0), lambda n, bits: n + bits)
    enough = ((100 + percent) * common >= least) & ((100 + percent) * (F.col("x.n_shingles") - missing) >= least)
    return node_pairs(x.join(y, (F.col("x.token") == F.col("y.token")) & apart & enough))


def grouped_sets(documents: DataFrame, percent: int) -> DataFrame:
    """The rows of ``near_texts`` with ``node``, the name of the row's set, and ``first_node``, that of the set to keep.

    The set to keep is the first by name among those with the smallest id of the group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(named_sets(texts, percent), "shingle-sets")
    usable = sets.where("doc_id is not null and n_shingles > 0")
    members, facts = early_tokens(sampled_sets(texts, percent), usable, percent)

    typical = members.groupBy("token").agg(F.min(F.struct("own", "node", "n_shingles")).alias("first"))
    x, y = members.alias("x"), typical.select("token", "first.*").alias("y")
    pivots = x.join(y, F.col("x.token") == F.col("y.token")).where((F.col("x.node") != F.col("y.node")) & sizes_fit("x", "y", percent))
    first = written(filtered_pairs(node_pairs(pivots), facts, percent), "pairs")
    wanted = members.select("node").distinct()
    ids = usable.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    chosen = texts.join(broadcast_if_small(documents.sparkSession, ids), "doc_id", "left_semi")
    whole = written(whole_sets(chosen).join(wanted, "node", "left_semi").dropDuplicates(["node"]), "whole-sets")
    links = written(linked_pairs(first, whole, percent), "links")
    grouped = connected_components(links)

    labelled = members.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), (F.count(F.lit(1)) > CROWD).alias("crowded")
    ).where("low < high").select("token", "crowded")
    open_members = written(labelled.join(mixed, "token"), "open-tokens")
    x, y = (open_members.where("not crowded").alias(name) for name in ("x", "y"))
    apart = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") < F.col("y.component")) & sizes_fit("x", "y", percent))
    crowd = open_members.where("crowded").select("node", "component").distinct()
    pairs = node_pairs(apart).unionByName(crowded_pairs(crowd, whole, percent)).distinct()
    rest = filtered_pairs(pairs.join(first, ["a", "b"], "left_anti"), facts, percent)
    more = linked_pairs(rest, whole, percent)
    components = connected_components(links.unionByName(more))

    named = sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.where("doc_id is not null").groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    found = named.join(names, "component", "left")
    alone = F.col("n_shingles") == 0
    alone |= F.col("doc_id").isNull()
    return found.select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        "node", F.when(alone, F.col("node")).otherwise(F.col("first.node")).alias("first_node"),
    )


def near_texts(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group the rows of ``documents`` whose texts are linked, directly or through others.

    ``documents`` needs an integer ``doc_id`` and ``text``.  Two texts are
    linked if their sets of shingles have at least ``percent`` of their union
    in common.  Null texts, texts without words and rows without an id are
    linked with nothing.  Returns doc_id, n_shingles and component_id, the
    smallest id of the group, for every row; other columns are not returned.
    """
    return grouped_sets(documents, percent).select("doc_id", "n_shingles", "component_id")


def drop_near_copies(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    An id may stand for several texts, each of which is judged by itself.  Of
    repeated rows with one id and text, one stays.  Rows without an id, and
    those whose text is linked with nothing, all stay.
    """
    spark = documents.sparkSession
    groups = written(grouped_sets(documents, percent).where("doc_id is not null"), "near-copies")
    copies = groups.where("doc_id <> component_id or node <> first_node").select("doc_id", "node").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    others = broadcast_if_small(spark, copies.select("doc_id").unionByName(repeated).distinct())
    again = documents.join(broadcast_if_small(spark, repeated), "doc_id", "left_semi")
    texts = again.select("doc_id", "text", text_name("text").alias("node")).join(copies, ["doc_id", "node"], "left_anti")
    # Texts with equal sets are copies too, unless they have no words.
    kept = texts.groupBy("doc_id", "node", F.when(F.col("node").isNull(), F.col("text"))).agg(F.min("text").alias("text")).alias("kept")
    same = (F.col("again.doc_id") == F.col("kept.doc_id")) & F.col("again.text").eqNullSafe(F.col("kept.text"))
    left = again.alias("again").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns).unionByName(left.select(*documents.columns))

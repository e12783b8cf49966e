"""How often to repeat each document so that sources reach their share of a training mix.

Entropy balancing chooses, among all rates that give every source its target of
words, those that stay closest to one copy of each document.  They have the
form ``exp(tilt * x)`` with one tilt per source, bounded by the most copies
allowed.  The tilts solve a convex problem, by Newton's method.  The share ``x``
is size / (size + mean size), so that very long documents neither vanish from a
source that shrinks nor crowd out the others in one that grows.

A rate depends on source and size only.  All steps up to the last therefore
work on counts of documents by source and size, which are far fewer than the
documents, and each step is an aggregate over all sources at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigroup.llm.storage import hash_pair, written
from lexigroup.session import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size among which copies are dealt out in one window.
GROUP = 4096
TOLERANCE = 1e-7


def source_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``target``: all words shared out by ``weight``, at most ``max_copies`` times ``source_size``.

    What a source can't take goes to the others by weight, until none is above
    its limit.
    """
    most = F.col("source_size") * max_copies
    total, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    full, share = 0, (total or 0) / (free or 1)
    while True:
        above = F.col("weight") * share > most
        n, taken, free = sources.agg(F.count_if(above), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight")))).first()
        if n == full or not free:
            break
        full, share = n, (total - taken) / free
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(float(share))))


def balanced_tilts(cells: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """The tilt of each source with which the rates of its documents add up to its target.

    ``cells`` has source_id, size and n.  A Newton step that leaves the interval
    known to hold the solution is replaced by its middle, or doubled while the
    interval is open.
    """
    spark = cells.sparkSession
    at_most = F.col("target") >= F.col("source_size") * max_copies
    start = F.when(at_most, F.lit(1e300)).otherwise(2 * F.log(F.col("target") / F.col("source_size")))
    unknown = F.lit(None).cast("double")
    tilts = written(
        sources.where("target > 0").select("source_id", "target", "mean_size", start.alias("tilt"), unknown.alias("low"), unknown.alias("high"), at_most.alias("done")),
        "tilts",
    )
    while tilts.where("not done").limit(1).count():
        rated = cells.join(broadcast_if_small(spark, tilts.where("not done")), "source_id").withColumn("x", F.col("size") / (F.col("size") + F.col("mean_size")))
        rate = F.exp(F.col("tilt") * F.col("x"))
        words = F.col("n") * F.col("size")
        sums = rated.groupBy("source_id").agg(
            F.sum(words * F.least(rate, F.lit(float(max_copies)))).alias("words"), F.sum(F.when(rate < max_copies, words * F.col("x") * rate)).alias("slope")
        )
        error = F.col("words") - F.col("target")
        low, high = F.when(error < 0, F.col("tilt")).otherwise(F.col("low")), F.when(error > 0, F.col("tilt")).otherwise(F.col("high"))
        stepped = tilts.where("not done").join(broadcast_if_small(spark, sums), "source_id").select(
            "source_id", "target", "mean_size", "tilt", low.alias("low"), high.alias("high"), (F.abs(error) <= TOLERANCE * F.col("target")).alias("done"),
            (F.col("tilt") - F.try_divide(error, F.col("slope"))).alias("newton"),
        )
        middle = (F.col("low") + F.col("high")) / 2
        outward = F.when(F.col("high").isNull(), 2 * F.abs("tilt") + 1).otherwise(-2 * F.abs("tilt") - 1)
        inside = F.when(F.col("newton") > F.coalesce("low", outward), F.col("newton") < F.coalesce("high", outward))
        following = F.when(F.col("done"), F.col("tilt")).when(inside, F.col("newton")).otherwise(F.coalesce(middle, outward))
        # An interval without a number in between is solved as well as doubles can.
        done = F.col("done") | F.coalesce((following == F.col("low")) | (following == F.col("high")), F.lit(False))
        new = stepped.select("source_id", "target", "mean_size", following.alias("tilt"), "low", "high", done.alias("done"))
        tilts = written(tilts.where("done").unionByName(new), "tilts")
    return tilts.select("source_id", "tilt")


def copies_by_size(cells: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Whole copies for the documents of each source and size: (source_id, size, n, copies).

    Rounding the running sum of rates leaves each source a little off its
    target.  One size of each power of two then takes a few copies more or
    fewer, from long to short documents, which leaves an error of few words.
    """
    x = F.coalesce(F.try_divide(F.col("size"), F.col("size") + F.col("mean_size")), F.lit(0.0))
    rate = F.least(F.exp(F.col("tilt") * x), F.lit(float(max_copies)))
    running = F.sum("rate").over(Window.partitionBy("source_id").orderBy(F.desc("size")))
    before = F.coalesce(F.lag("total").over(Window.partitionBy("source_id").orderBy(F.desc("size"))), F.lit(0))
    rounded = written(
        cells.join(broadcast_if_small(cells.sparkSession, sources), "source_id")
        .select("source_id", "size", "n", "target", (F.col("n") * rate).alias("rate"))
        .withColumn("total", F.round(running).cast("long"))
        .select("source_id", "size", "n", "target", F.least(F.col("total") - before, F.col("n") * max_copies).alias("copies")),
        "rounded-copies",
    )
    room = F.col("n") * max_copies - F.col("copies")
    classes = rounded.where("size > 0").groupBy("source_id", "target", F.floor(F.log2("size")).alias("class")).agg(
        F.sum(F.col("copies") * F.col("size")).alias("words"),
        F.max_by(F.struct("size", "copies", room.alias("room")), F.struct(F.least(room, F.col("copies")), room, "size")).alias("cell"),
    )
    moved = classes.groupBy("source_id").agg((F.first("target") - F.sum("words")).alias("left"), F.sort_array(F.collect_list("cell"), asc=False).alias("cells"))

    def move(state, cell):
        more = F.greatest(F.least(F.round(state["left"] / cell["size"]).cast("long"), cell["room"]), -cell["copies"])
        moves = F.concat(state["moves"], F.array(F.struct(cell["size"].alias("size"), more.alias("more"))))
        return F.struct((state["left"] - more * cell["size"]).alias("left"), moves.alias("moves"))

    nothing = F.struct(F.col("left").alias("left"), F.array().cast("array<struct<size:int,more:bigint>>").alias("moves"))
    moves = moved.select("source_id", F.inline(F.aggregate("cells", nothing, move)["moves"]))
    return rounded.join(broadcast_if_small(cells.sparkSession, moves), ["source_id", "size"], "left").select(
        "source_id", "size", "n", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")
    )


def dealt_copies(documents: DataFrame, cells: DataFrame) -> DataFrame:
    """Give the copies of each source and size to its documents, those with small hashes first.

    Many documents of one source and size are split into groups by hash, which
    get copies in proportion to their number.
    """
    group = F.pmod("h", F.ceil(F.col("n") / GROUP))
    placed = documents.join(broadcast_if_small(documents.sparkSession, cells), ["source_id", "size"]).select(
        "*", group.alias("group"), F.floor(F.col("copies") / F.col("n")).alias("each"), (F.col("copies") % F.col("n")).alias("more")
    )
    cell = ["source_id", "size"]
    running = F.sum("here").over(Window.partitionBy(*cell).orderBy("group"))
    upto = lambda n: F.floor(F.col("more") * n / F.col("n"))
    quotas = placed.where((F.col("n") > GROUP) & (F.col("more") > 0)).groupBy(*cell, "group", "more", "n").agg(F.count(F.lit(1)).alias("here")).select(
        *cell, "group", (upto(running) - upto(running - F.col("here"))).alias("quota")
    )
    nth = F.row_number().over(Window.partitionBy(*cell, "group").orderBy("h", "doc_id"))
    found = placed.join(broadcast_if_small(documents.sparkSession, quotas), [*cell, "group"], "left")
    return found.withColumn("copies", F.col("each") + (nth <= F.coalesce("quota", "more")).cast("long"))


def mix_documents(documents: DataFrame, weights: DataFrame, max_copies: int = 3) -> DataFrame:
    """How many copies of each document a mix of as many words as the corpus has takes.

    ``documents`` needs doc_id, source and text, ``weights`` each source once
    with its positive ``weight``; null is a source like any other, and one
    without a weight is left out of the mix.  A word is a run of anything but
    white space of ASCII; null texts have none.  Returns for every row doc_id,
    source, size, source_size, target (the words its source should give),
    copies and taken (size times copies).  Repeated rows are documents of their
    own, and the same input always gives the same copies.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    sized = written(documents.select("doc_id", "source", size.alias("size"), hash_pair(F.col("doc_id"))[1].alias("h")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size")).alias("t")
    same = F.col("t.source").eqNullSafe(F.col("w.source"))
    sources = written(
        totals.join(broadcast_if_small(spark, weights).alias("w"), same, "left")
        .select("t.*", F.coalesce(F.col("weight"), F.lit(0)).cast("double").alias("weight"), F.monotonically_increasing_id().alias("source_id")),
        "sources",
    )
    sources = written(source_targets(sources, max_copies), "source-targets")
    s, d = broadcast_if_small(spark, sources.select("source", "source_id")).alias("s"), sized.alias("d")
    rows = d.join(s, F.col("d.source").eqNullSafe(F.col("s.source"))).select("doc_id", "source_id", "size", "h")
    cells = written(rows.groupBy("source_id", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    tilted = sources.join(balanced_tilts(cells, sources, max_copies), "source_id").select("source_id", "target", "mean_size", "tilt")
    copies = written(copies_by_size(cells, tilted, max_copies), "copies")
    unused = cells.join(sources.where("target = 0"), "source_id", "left_semi").select("source_id", "size", "n", F.lit(0).cast("long").alias("copies"))
    dealt = dealt_copies(rows, copies.unionByName(unused))
    known = broadcast_if_small(spark, sources.select("source_id", "source", "source_size", "target"))
    return dealt.join(known, "source_id").select(
        "doc_id", "source", F.col("size").cast("long").alias("size"), "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )

"""The word tables of the study as they are published, without the words of the stop lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.operators import terms
from lexigroup.plans import keywords, shared
from lexigroup.session import small_values, work_path
from lexigroup.sources import sinks

#: Layers of the stop lists that analyses of wording leave out.
STOP_LAYERS = ("english", "extraction", "genre")

#: The groups in the order in which tables show them, after the rows for all of them.
LABEL_ORDER = [
    "consumptive", "environmental", "firstnations", "government", "resourcemanagers", "regional",
    "commercialnon", "research", "electedrep", "notcategorisable",
]
COLUMNS = ["result", "label", "label_order", "rank", "feature", "score"]


def word_tables(spark: SparkSession, root: str, layers=STOP_LAYERS) -> dict[str, DataFrame]:
    """Four ranked word lists (label, rank, feature, score) over the corpus without stop words.

    ``keywords`` and ``frequent`` are lists of each group, ``shared`` counts the
    groups that have a word in their frequent list, and ``overall`` has the most
    frequent words of the corpus.
    """
    stop = shared.stop_list(spark, root, layers)
    frequent = keywords.top_terms_by_group(spark, root, stopwords=stop)
    in_lists = frequent.groupBy("feature").agg(F.count(F.lit(1)).alias("score"))
    overall = shared.term_counts(spark, root, stop).groupBy("feature").agg(F.sum("n").alias("score"))
    order = [F.desc("score"), F.col("feature")]
    tables = {
        "keywords": keywords.top_keywords(spark, root, stopwords=stop).withColumnRenamed("chi2", "score"),
        "frequent": frequent.withColumnRenamed("frequency", "score"),
        "shared": terms.ranked(in_lists, [], order).withColumn("label", F.lit("all")),
        "overall": terms.top_n(overall, order, 50).withColumn("label", F.lit("all")),
    }
    return {name: t.select("label", "rank", "feature", F.col("score").cast("double").alias("score")) for name, t in tables.items()}


def publish_keywords(spark: SparkSession, root: str, layers=STOP_LAYERS) -> DataFrame:
    """Save the published word tables and return them as one table, read back.

    Each list is saved by group, and the keywords also as a table to print,
    with a row for each rank and a column for each group.
    """
    out = work_path(spark, root, "published")
    level = F.when(F.col("label") == "all", F.lit(0)).otherwise(terms.level_of("label", LABEL_ORDER))
    saved = []
    for name, table in word_tables(spark, root, layers).items():
        labelled = table.select(F.lit(name).alias("result"), "label", level.alias("label_order"), "rank", "feature", "score")
        sinks.write_result(labelled, f"{out}/{name}", split_by="label", replace=True)
        saved.append(sinks.read_result(spark, f"{out}/{name}", labelled.schema))
    groups = sorted(small_values(saved[0], "label"), key=lambda g: (LABEL_ORDER + [g]).index(g))
    wide = saved[0].groupBy("rank").pivot("label", groups).agg(F.first("feature")).orderBy("rank")
    sinks.write_result(wide.coalesce(1), f"{out}/keywords_wide", fmt="csv", replace=True)
    return reduce(DataFrame.unionByName, saved).select(*COLUMNS)


def printed_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The saved table with a row for each rank and the keywords of each group."""
    path = work_path(spark, root, "published", "keywords_wide")
    return spark.read.options(**sinks.CSV_TEXT, header=True).csv(path).withColumn("rank", F.col("rank").cast("int"))

"""Submissions written from campaign letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigroup.functions.text import fold_quotes, percent
from lexigroup.functions.tokens import lower_all, tokenize


def campaign_letters(files: DataFrame, min_words: int = 8, min_files: int = 5) -> DataFrame:
    """How much of each file is wording that others share, and its most widely shared passage.

    A passage is a line.  Passages with the same words in the same order are the
    same, whatever their case, spacing and punctuation.  One of at least
    ``min_words`` words in at least ``min_files`` files is shared.  Passages are
    matched by digest and counted once for each file before they are shuffled,
    so a letter that a third of all people sent is no larger task than others.
    """
    text = fold_quotes(F.coalesce("content", F.lit("")))
    lines = files.select("file_id", F.explode(F.split(text, r"\r\n|\n|\r")).alias("line"))
    worded = lines.select("file_id", lower_all(tokenize("line")).alias("words")).where(F.size("words") >= min_words)
    passages = worded.select("file_id", F.size("words").alias("size"), F.array_join("words", " ").alias("passage"))
    named = passages.withColumn("digest", F.sha2("passage", 256))
    used = named.groupBy("file_id", "digest").agg(F.count(F.lit(1)).alias("times"), F.first("size").alias("size"))
    shared = used.groupBy("digest").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") >= min_files)
    wording = named.select("digest", "passage").join(shared, "digest").groupBy("digest", "n_files").agg(F.min("passage").alias("passage"))
    found = used.join(wording, "digest").groupBy("file_id").agg(
        F.sum(F.col("times") * F.col("size")).alias("n_shared"), F.min(F.struct((-F.col("n_files")).alias("n"), "passage")).alias("best")
    )
    sized = files.select("file_id", "collection", "submission_id", F.size(tokenize(text)).cast("long").alias("n_words"))
    n_shared = F.coalesce("n_shared", F.lit(0)).cast("long")
    return sized.join(found, "file_id", "left").select(
        "file_id", "collection", "submission_id", "n_words", n_shared.alias("n_shared"), percent(n_shared, "n_words").alias("shared_pct"),
        F.col("best.passage").alias("passage"), F.coalesce(-F.col("best.n"), F.lit(0)).cast("long").alias("n_files"),
    )

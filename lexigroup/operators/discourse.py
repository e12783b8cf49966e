"""How often dated texts speak of a subject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.functions.text import fold_quotes, percent
from lexigroup.functions.tokens import lower_all, tokenize


def word_timeline(texts: DataFrame, families: dict[str, list[str]]) -> DataFrame:
    """Texts that use each family of words, by source and month.

    ``texts`` has source, date and text.  Every family has a row for each month
    in which the source has a text, also where none of them uses it.
    """
    words = texts.select("source", F.trunc("date", "month").alias("month"), lower_all(tokenize(fold_quotes("text"))).alias("words"))

    def hits(family: list[str]) -> Column:
        return F.size(F.filter("words", lambda w: w.isin(family)))

    counted = words.select("source", "month", *(hits(family).alias(name) for name, family in families.items()))
    monthly = counted.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.array(*(
            F.struct(F.lit(name).alias("family"), F.count_if(F.col(name) > 0).alias("n_using"), F.sum(name).alias("n_hits")) for name in families
        )).alias("families"),
    )
    return monthly.select("source", "month", "n_texts", F.inline("families")).select(
        "source", "month", "family", "n_texts", "n_using", "n_hits", percent("n_using", "n_texts").alias("pct")
    )

"""Who wrote what, across inquiries: agreed names of authors, and labels that follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.functions.text import clean_text, normalise_author, strip_ws
from lexigroup.operators.terms import level_of
from lexigroup.schemas import FALLBACK_LABEL, LABEL_COLUMNS
from lexigroup.session import stored

#: Entries that stand for no author.
UNNAMED = ["Name withheld", "Confidential", ""]


def folded_name(name) -> Column:
    """A name as it is compared: in lower case, with single spaces; null if it names nobody."""
    folded = clean_text(name, quotes=False, lower=True, squish=True)
    return F.when(~folded.isin([n.lower() for n in UNNAMED]), folded)


def same_authors(pairs: DataFrame) -> DataFrame:
    """(name, author) for every name in ``pairs`` (a, b) of names of one author.

    An author is called by the first of their names.  Every pass gives each name
    the first author of its neighbours and then the author of that one, so long
    chains of names need few passes.
    """
    both = stored(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "author-pairs")
    known = both.groupBy(F.col("a").alias("name")).agg(F.least(F.min("b"), F.col("a")).alias("author"))
    while True:
        known = stored(known, "authors")
        near = both.join(known, F.col("b") == F.col("name")).groupBy("a").agg(F.min("author").alias("near"))
        step = known.join(near, F.col("name") == F.col("a")).select("name", F.least("author", "near").alias("next"), F.col("author").alias("last"))
        jump = known.select(F.col("name").alias("next"), F.col("author").alias("beyond"))
        new = stored(step.join(jump, "next").select("name", F.least("next", "beyond").alias("author"), "last"), "authors")
        if new.where("author <> last").isEmpty():
            return known
        known = new.select("name", "author")


def most_frequent(rows: DataFrame, by: str, value: str) -> DataFrame:
    """The value that most rows of each group have, the first in binary order among equals."""
    counts = rows.groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(by).agg(F.min(F.struct((-F.col("n")).alias("n"), value)).alias("best")).select(by, F.col(f"best.{value}").alias(value))


def canonical_authors(documents: DataFrame, sheet: DataFrame) -> DataFrame:
    """The agreed name of each document's author, and how much the author wrote.

    A row of the label sheet with a canonical name says that both of its names
    are one author's.  The agreed name is the canonical one that most rows give,
    or else the one on most of the author's documents.
    """
    rows = sheet.distinct().select(
        folded_name(normalise_author("submitter")).alias("a"), folded_name(normalise_author("submitter_canonical")).alias("b"),
        strip_ws("submitter_canonical").alias("canonical"),
    ).where("a is not null and b is not null")
    authors = same_authors(rows.select("a", "b"))
    agreed = most_frequent(rows.join(authors, F.col("a") == F.col("name")), "author", "canonical")
    named = documents.select("collection", "id", "author_normalised", folded_name("author_normalised").alias("name"))
    known = named.join(authors, "name", "left").withColumn("author", F.coalesce("author", "name"))
    written = known.where("author is not null")
    per_collection = written.groupBy("author", "collection").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_collection.groupBy("author").agg(F.sum("n").alias("n_documents"), F.count(F.lit(1)).alias("n_collections"))
    facts = sizes.join(agreed, "author", "left").join(most_frequent(written, "author", "author_normalised").withColumnRenamed("author_normalised", "usual"), "author")
    return known.join(facts, "author", "left").select(
        "collection", "id", "author_normalised", F.coalesce("canonical", "usual").alias("submitter_canonical"), "n_documents", "n_collections"
    )


def suggest_labels(documents: DataFrame, accepted: DataFrame) -> DataFrame:
    """For each document without a primary label the one that most of its author's other documents have.

    ``accepted`` has the labels (collection, submission_id, label, priority).
    Among equally frequent labels the first column of the sheet wins.
    """
    primary = accepted.where((F.col("priority") == 1) & (F.col("label") != FALLBACK_LABEL)).select("collection", F.col("submission_id").alias("id"), "label")
    known = documents.select("collection", "id", "author_normalised").join(primary, ["collection", "id"], "left")
    counts = known.where(F.col("label").isNotNull() & ~F.col("author_normalised").isin(UNNAMED)).groupBy("author_normalised", "label").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-level_of("label", LABEL_COLUMNS)).alias("place"), "label"))
    evidence = counts.groupBy("author_normalised").agg(best.alias("best"), F.sum("n").alias("n_evidence"))
    return known.where("label is null").join(evidence, "author_normalised", "left").select(
        "collection", "id", "author_normalised", F.col("best.label").alias("suggested_label"),
        F.coalesce("best.n", F.lit(0)).cast("long").alias("n_support"), F.coalesce("n_evidence", F.lit(0)).cast("long").alias("n_evidence"),
    )

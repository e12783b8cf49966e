"""Jobs that follow authors across inquiries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.functions.text import normalise_author, strip_ws
from lexigroup.operators import authors
from lexigroup.operators.prepare import manifest_records
from lexigroup.plans.corpus import accepted_labels
from lexigroup.session import work_path
from lexigroup.sources import sinks
from lexigroup.sources.tables import read_table


def _documents(spark: SparkSession, root: str) -> DataFrame:
    """Key and author of every document that the corpus has, without reading texts."""
    records, _ = manifest_records(read_table(spark, root, "manifest_rows"), read_table(spark, root, "inquiry_catalogue"))
    return records.select("collection", "id", normalise_author(strip_ws("submitter")).alias("author_normalised"))


def canonical_authors(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its author's one agreed name."""
    return authors.canonical_authors(_documents(spark, root), read_table(spark, root, "label_sheet"))


def suggest_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels for unlabelled documents from their authors' other documents, also written as a sheet to check."""
    found = authors.suggest_labels(_documents(spark, root), accepted_labels(spark, root))
    sheet = found.orderBy("author_normalised", "collection", "id")
    sinks.write_single_csv(sheet, work_path(spark, root, "exports", "suggested_labels"), replace=True)
    return found

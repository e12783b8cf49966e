"""Read the corpus tables of an input folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigroup.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    Tables with a declared schema are read with it, so a drifted file fails
    loudly instead of changing types downstream.  Column pruning and filter
    pushdown reach the Parquet scan as usual.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

"""Session helpers: shared work folder and size guards.

Jobs that persist intermediate tables (tokens, corpus, models, stream
state) write them under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  A machine-local temporary folder
is only used when the session runs in local mode and nothing is set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for persisted tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session is local, a fresh temporary folder is created and recorded
    as the session's checkpoint folder; on a cluster an unset value is an
    error, since executors cannot share a machine-local folder.
    """
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; set it to a folder every executor can reach"
        )
    value = tempfile.mkdtemp(prefix="lexigroup-")
    spark.conf.set(_CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def full_path(root: str) -> str:
    """A local path made absolute; a URI such as ``hdfs://...`` as it is."""
    return root if "://" in root else os.path.abspath(root)


def work_path(spark: SparkSession, root: str, *parts: str) -> str:
    """A path under the shared folder, keyed by the input folder ``root``.

    Keying by the input folder keeps tables built from different inputs
    apart, so a rerun on the same input replaces its own outputs only.
    """
    tag = hashlib.sha1(full_path(root).encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), f"input-{tag}", *parts])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, which cuts its lineage."""
    path = f"{shared_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_values(df: DataFrame, column: str, limit: int = 10_000) -> list:
    """Collect the distinct values of a column that is known to be small.

    Used for group lists and other bounded dimension tables (labels,
    collections, folds).  Raises instead of silently pulling a large result
    to the driver.
    """
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted((r[0] for r in rows), key=lambda v: (v is None, v))


def small_rows(df: DataFrame, limit: int = 100_000) -> list:
    """Collect a DataFrame whose size is bounded by design, with a guard."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows")
    return rows


def broadcast_if_small(spark: SparkSession, df: DataFrame, max_rows: int = 2_000_000):
    """Broadcast ``df`` only when a count proves it is small.

    Returns the hinted DataFrame when it has at most ``max_rows`` rows and
    the plain one otherwise, so the join falls back to a shuffle join.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

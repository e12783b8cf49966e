"""Incremental post jobs: an idempotent merge of delivered batches, and
monthly counts maintained by Structured Streaming.

Both keep their state in tables under a folder the caller names (on a
cluster, a shared folder).  Every write is keyed by the batch it came from,
so replaying a batch after a failure rewrites the same files instead of
adding rows twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.operators import posts as ops
from lexigroup.schemas import SCHEMAS

_TABLE_COLS = ["post_id", "user_id", "ts", "text", "repost_of", "first_received", "last_received", "deliveries"]


# ------------------------------------------------------------ batch merge


def _log_path(table: str) -> str:
    return f"{table}/_batches"


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet; other read errors stop the batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def processed_batches(spark: SparkSession, table: str) -> DataFrame:
    """The batch log: one row per batch merged into the table, with its snapshot."""
    log = _existing(spark, _log_path(table))
    return spark.createDataFrame([], "batch string, version long") if log is None else log


def current_posts(spark: SparkSession, table: str) -> DataFrame:
    """The merged posts table as of the last recorded batch."""
    log = processed_batches(spark, table)
    latest = log.agg(F.max("version")).first()[0]
    if latest is None:
        return spark.createDataFrame([], SCHEMAS_MERGED)
    return spark.read.parquet(f"{table}/v={latest}")


SCHEMAS_MERGED = (
    "post_id bigint, user_id bigint, ts timestamp, text string, repost_of bigint, "
    "first_received timestamp, last_received timestamp, deliveries bigint"
)


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> bool:
    """Upsert one delivered batch into the posts table by ``post_id``.

    Rows with a null ``ts`` or ``text`` go to the batch's quarantine.  The
    new snapshot is written to a fresh version folder and only then is the
    batch recorded in the log, which is the commit: a batch already in the
    log is skipped, and a batch interrupted before its log entry is simply
    merged again.  Returns False when the batch was already merged.
    """
    log = processed_batches(spark, table)
    if log.where(F.col("batch") == batch_id).limit(1).count():
        return False
    version = (log.agg(F.max("version")).first()[0] or 0) + 1
    bad = F.col("ts").isNull() | F.col("text").isNull()
    batch.where(bad).write.mode("overwrite").parquet(f"{table}/_quarantine/batch={batch_id}")
    incoming = batch.where(~bad).select(
        "post_id",
        "user_id",
        "ts",
        "text",
        "repost_of",
        F.col("received_at").alias("first_received"),
        F.col("received_at").alias("last_received"),
        F.lit(1).cast("long").alias("deliveries"),
    )
    merged = (
        current_posts(spark, table)
        .unionByName(incoming)
        .groupBy("post_id")
        .agg(
            F.min_by(F.struct("user_id", "ts", "text", "repost_of"), F.col("first_received")).alias("_r"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("post_id", "_r.*", "first_received", "last_received", F.col("deliveries").cast("long"))
    )
    merged.write.mode("overwrite").parquet(f"{table}/v={version}")
    entry = spark.createDataFrame([(batch_id, version)], "batch string, version long")
    entry.write.mode("append").parquet(_log_path(table))
    return True


def merge_deliveries(spark: SparkSession, posts: DataFrame, table: str, batch_col: str) -> DataFrame:
    """Merge every batch of ``posts`` (named by ``batch_col``) in order and return the table."""
    from lexigroup.session import small_values

    for b in small_values(posts, batch_col, 100_000):
        merge_batch(spark, posts.where(F.col(batch_col) == b).drop(batch_col), table, str(b))
    return current_posts(spark, table).select(*_TABLE_COLS)


# ------------------------------------------------------------ monthly stream

_STATE_COLS = ["post_id", "user_id", "ts", "text", "repost_of", "received_at"]


def _located(df: DataFrame) -> DataFrame:
    """Add the Sydney month and whether the post counts (window and patterns)."""
    local = ops.local_ts("ts")
    matched = (
        (local >= F.lit(ops.STUDY_START).cast("timestamp_ntz"))
        & (local < F.lit(ops.STUDY_END).cast("timestamp_ntz"))
        & ops.any_pattern(F.col("text"), ops.BASIN_PATTERNS)
    )
    return df.select(
        *_STATE_COLS,
        F.year(F.to_date(local)).cast("int").alias("year"),
        F.month(F.to_date(local)).cast("int").alias("month"),
        F.coalesce(matched, F.lit(False)).alias("matched"),
    )


def _month_filter(months) -> "F.Column":
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def _update_months(spark: SparkSession, work: str):
    """The ``foreachBatch`` body.

    ``canonical`` holds, per post id, its earliest delivery, partitioned by
    Sydney month; ``monthly`` holds the counts per month.  A batch merges its
    deliveries with the canonical rows of the same ids (``min_by`` on
    ``received_at``, which is idempotent), then rewrites only the months
    those ids were or are now in, and recounts those months.
    """
    canonical = f"{work}/canonical"
    counts = f"{work}/monthly"

    def run(batch: DataFrame, epoch: int) -> None:
        incoming = batch.where(F.col("post_id").isNotNull() & F.col("ts").isNotNull()).select(*_STATE_COLS)
        ids = incoming.select("post_id").distinct()
        current = _existing(spark, canonical)
        old = current.join(ids, "post_id", "left_semi") if current is not None else None
        pool = incoming if old is None else incoming.unionByName(old.select(*_STATE_COLS))
        merged = _located(ops.first_delivery(pool))
        staging = f"{work}/staging/epoch={epoch}"
        merged.write.mode("overwrite").parquet(staging)
        merged = spark.read.parquet(staging)
        touched = merged.select("year", "month")
        if old is not None:
            touched = touched.unionByName(old.select("year", "month"))
        months = [(r["year"], r["month"]) for r in touched.distinct().collect() if r["year"] is not None]
        if not months:
            return
        keep = _month_filter(months)
        rest = current.where(keep & F.col("post_id").isNotNull()).join(ids, "post_id", "left_anti") if current is not None else None
        rewritten = merged.where(keep) if rest is None else merged.where(keep).unionByName(rest.select(*merged.columns))
        # Only months with rows are overwritten, so one that its last post left needs an empty row.
        grid = spark.createDataFrame(months, "year int, month int")
        blank = [F.lit(None).cast(t).alias(c) for c, t in rewritten.dtypes if c not in ("year", "month", "matched")]
        rewritten = rewritten.unionByName(grid.select("year", "month", *blank, F.lit(False).alias("matched")))
        rewritten.write.mode("overwrite").parquet(f"{staging}-months")
        (
            spark.read.parquet(f"{staging}-months")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(canonical)
        )
        in_months = spark.read.parquet(canonical).where(keep & F.col("matched"))
        dated = in_months.withColumn("local_date", F.make_date("year", "month", F.lit(1))).withColumn(
            "is_repost", F.col("repost_of").isNotNull()
        )
        recount = ops.monthly_counts(dated)
        full = grid.join(recount, ["year", "month"], "left").fillna(0)
        (
            full.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(counts)
        )

    return run


def monthly_counts_stream(spark: SparkSession, source: str, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the monthly post-count stream over the files in ``source`` until caught up.

    Posts are read as a stream of Parquet files.  Every post id keeps its
    earliest delivery however the deliveries are spread over batches, so
    redelivered posts never count twice, a post arriving months late
    updates its own month, and a delivery that turns out to be earlier than
    the stored one replaces it.  The stream's checkpoint records finished
    batches; a restarted run resumes after the last one, and a replayed
    batch recomputes the same partitions.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["posts"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(_update_months(spark, work))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/monthly").where(F.col("total") > 0).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "total", "num_rt", "num_not_rt", "num_unique", "num_unique_users",
    )

"""Incremental jobs: replays, restarts and arrival order must not change results."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lexigroup.operators import posts as ops
from lexigroup.streaming import posts as stream

UTC = dt.timezone.utc
SCHEMA = "post_id long, user_id long, ts timestamp, text string, repost_of long, received_at timestamp"


def _posts(spark):
    # Made-up deliveries: a redelivery, a late post, a null text and an unmatched post.
    t = dt.datetime
    rows = [
        (1, 7, t(2019, 1, 5, tzinfo=UTC), "basin plan now", None, t(2019, 1, 5, 1, tzinfo=UTC)),
        (1, 7, t(2019, 1, 5, tzinfo=UTC), "basin plan now", None, t(2019, 3, 1, tzinfo=UTC)),
        (2, 8, t(2019, 1, 6, tzinfo=UTC), "RT murrin river", 1, t(2019, 1, 6, 1, tzinfo=UTC)),
        (3, 9, t(2019, 1, 7, tzinfo=UTC), "nothing here", None, t(2019, 1, 7, 1, tzinfo=UTC)),
        (4, 9, t(2019, 2, 7, tzinfo=UTC), "the basinplan", None, t(2019, 9, 7, tzinfo=UTC)),
        (5, 9, t(2019, 2, 8, tzinfo=UTC), None, None, t(2019, 2, 8, tzinfo=UTC)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_is_idempotent_and_order_free(spark):
    posts = _posts(spark).withColumn("_batch", F.date_format("received_at", "yyyy-MM"))
    a = tempfile.mkdtemp(prefix="merge-a-")
    b = tempfile.mkdtemp(prefix="merge-b-")
    first = stream.merge_deliveries(spark, posts, a, "_batch").collect()
    batches = sorted({r["_batch"] for r in posts.collect()}, reverse=True)
    for name in batches + batches:
        stream.merge_batch(spark, posts.where(F.col("_batch") == name).drop("_batch"), b, name)
    second = stream.current_posts(spark, b).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    by_id = {r["post_id"]: r for r in first}
    assert by_id[1]["deliveries"] == 2
    assert by_id[1]["first_received"] < by_id[1]["last_received"]
    assert 5 not in by_id
    assert sorted(by_id) == [1, 2, 3, 4]


def test_stream_equals_batch_counts_and_survives_restart(spark):
    posts = _posts(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    (
        posts.withColumn("m", F.date_format("received_at", "yyyy-MM"))
        .write.mode("overwrite")
        .partitionBy("m")
        .parquet(landing)
    )
    first = stream.monthly_counts_stream(spark, landing, work, 1).collect()
    again = stream.monthly_counts_stream(spark, landing, work, 1).collect()
    batch = ops.monthly_counts(ops.match_posts(posts)).collect()
    assert _sorted(first) == _sorted(batch) == _sorted(again)


def test_last_post_of_a_month_moves(spark, tmp_path):
    """Made-up deliveries: an earlier one, which arrives later, puts the only post of March in January."""
    t = dt.datetime
    deliveries = [
        (1, 7, t(2019, 3, 5, tzinfo=UTC), "basin plan now", None, t(2019, 3, 6, tzinfo=UTC)),
        (1, 7, t(2019, 1, 5, tzinfo=UTC), "basin plan now", None, t(2019, 1, 6, tzinfo=UTC)),
        (2, 7, t(2019, 3, 7, tzinfo=UTC), "the basinplan", None, t(2019, 3, 8, tzinfo=UTC)),
    ]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    found = []
    for delivery in deliveries:
        spark.createDataFrame([delivery], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        counts = stream.monthly_counts_stream(spark, landing, work, 1).collect()
        found.append({(r["year"], r["month"]): r["total"] for r in counts})
    assert found == [{(2019, 3): 1}, {(2019, 1): 1}, {(2019, 1): 1, (2019, 3): 1}]


def _sorted(rows):
    return sorted(tuple(r) for r in rows)

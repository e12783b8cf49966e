"""How posts spread, and what drives their number from month to month.

All functions take the posts of ``match_posts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigroup.functions.stats import chi2_signed
from lexigroup.functions.text import percent
from lexigroup.operators.terms import ranked

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def middle_times(reposts: DataFrame) -> DataFrame:
    """(repost_of, half_at): when the first half of each post's reposts, rounded up, was complete.

    Reposts are counted by the hour to find the hour in question; only those of
    this hour are put in order, so a post with a third of all reposts is no
    task of its own.
    """
    hours = Window.partitionBy("repost_of").orderBy("hour").rowsBetween(*_SO_FAR)
    hourly = reposts.groupBy("repost_of", F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    counted = hourly.withColumn("so_far", F.sum("n").over(hours)).withColumn("half", F.ceil(F.sum("n").over(Window.partitionBy("repost_of")) / 2))
    chosen = counted.where("so_far >= half and so_far - n < half").select("repost_of", "hour", (F.col("half") - F.col("so_far") + F.col("n")).alias("place"))
    times = reposts.withColumn("hour", F.date_trunc("hour", "ts")).join(chosen, ["repost_of", "hour"])
    order = Window.partitionBy("repost_of").orderBy("ts").rowsBetween(*_SO_FAR)
    placed = times.groupBy("repost_of", "ts", "place").agg(F.count(F.lit(1)).alias("n")).withColumn("so_far", F.sum("n").over(order))
    return placed.where("so_far >= place").groupBy("repost_of").agg(F.min("ts").alias("half_at"))


def repost_reach(matched: DataFrame) -> DataFrame:
    """How far and how fast each reposted post spread, and the share of its most active account.

    Reposts count for the post that they name; chains are not followed.
    ``in_data`` says whether that post is itself among ``matched``.
    """
    reposts = matched.where("repost_of is not null").select("repost_of", "user_id", "ts")
    by_user = reposts.groupBy("repost_of", "user_id").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"))
    reach = by_user.groupBy("repost_of").agg(
        F.sum("n").alias("n_reposts"), F.count("user_id").alias("n_users"), F.min("first").alias("first_repost"), F.max("n").alias("most")
    )
    known = matched.select(F.col("post_id").alias("repost_of"), F.lit(True).alias("known"))
    hours = (F.unix_micros("half_at") - F.unix_micros("first_repost")) / 3.6e9
    return reach.join(middle_times(reposts), "repost_of", "left").join(known, "repost_of", "left").select(
        F.col("repost_of").alias("post_id"), F.coalesce("known", F.lit(False)).alias("in_data"), "n_reposts", "n_users", "first_repost",
        hours.alias("hours_to_half"), percent("most", "n_reposts").alias("top_user_pct"),
    )


def volume_drivers(matched: DataFrame, token_counts: DataFrame, k: int = 10, min_posts: int = 10) -> DataFrame:
    """The ``k`` words that set each month's posts apart from other months', and the month's most reposted post.

    ``token_counts`` has the posts of each month that contain a token.  Words of
    one character and those in fewer than ``min_posts`` posts are left out.
    """
    month = F.trunc("local_date", "month")
    words = token_counts.where(F.char_length("t") >= 2).select(F.make_date("year", "month", F.lit(1)).alias("month"), F.col("t").alias("word"), "n_tweets")
    usual = words.groupBy("word").agg(F.sum("n_tweets").alias("everywhere")).where(F.col("everywhere") >= min_posts)
    counted = words.join(usual, "word")
    totals = counted.groupBy("month").agg(F.sum("n_tweets").alias("month_total"))
    sums = totals.withColumn("total", totals.select(F.sum("month_total")).scalar())
    here, elsewhere = F.col("n_tweets"), F.col("everywhere") - F.col("n_tweets")
    score = chi2_signed(here, elsewhere, F.col("month_total") - here, F.col("total") - F.col("month_total") - elsewhere)
    scored = counted.join(F.broadcast(sums), "month").withColumn("chi2", score).where("chi2 > 0")
    best = ranked(scored, ["month"], [F.desc("chi2"), F.col("word")], k)

    posts = matched.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n_posts"))
    reposts = matched.where("repost_of is not null").groupBy(month.alias("month"), "repost_of").agg(F.count(F.lit(1)).alias("n"))
    top = reposts.groupBy("month").agg(F.max(F.struct("n", (-F.col("repost_of")).alias("id"))).alias("top"))
    return best.join(F.broadcast(posts), "month").join(F.broadcast(top), "month", "left").select(
        "month", "rank", "word", "chi2", "n_tweets", percent("n_tweets", "n_posts").alias("pct"), "n_posts",
        (-F.col("top.id")).alias("top_post"), F.coalesce("top.n", F.lit(0)).cast("long").alias("n_reposts"),
    )

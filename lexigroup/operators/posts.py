"""Social-post time series: matching, calendar buckets and monthly trends.

Posts are bucketed by their local calendar date in the study's time zone.
Counts at three grains (all, year, month) come from one grouping-sets
aggregate; the two distinct measures are exact and are never summed across
buckets.  Monthly series are completed with zeros from a month calendar
generated from the study window, which is a parameter, not data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.functions.text import STATS_TOKEN

# Basin keyword patterns searched anywhere in the lower-cased post text.
BASIN_PATTERNS = [
    "basin ?plan",
    "basin ?authority",
    "bda",
    "river ?murrin",
    "murrin ?river",
    "river ?darrow",
    "murrin[ -]?darrow",
]

STUDY_TZ = "Australia/Sydney"
STUDY_START = "2018-11-01"
STUDY_END = "2023-07-01"

_MEASURES = ["total", "num_rt", "num_not_rt", "num_unique", "num_unique_users"]


def local_ts(ts, tz: str = STUDY_TZ) -> Column:
    """Wall-clock time in ``tz`` of an instant, as a zone-less timestamp.

    The source zone is the session's, which is also how the instant is
    first shown, so the result does not depend on the session setting.
    """
    return F.convert_timezone(None, F.lit(tz), F.col(ts) if isinstance(ts, str) else ts)


def first_delivery(posts: DataFrame) -> DataFrame:
    """One row per post_id: the delivery with the earliest ``received_at``.

    ``min_by`` is a partial aggregate, so redeliveries collapse before the
    shuffle on post_id.
    """
    cols = [c for c in posts.columns if c != "post_id"]
    picked = posts.groupBy("post_id").agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_r"))
    return picked.select("post_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def any_pattern(text: Column, patterns: list[str]) -> Column:
    return F.lower(text).rlike("(?:" + ")|(?:".join(patterns) + ")")


def match_posts(
    posts: DataFrame,
    patterns: list[str] = BASIN_PATTERNS,
    start: str = STUDY_START,
    end: str = STUDY_END,
    tz: str = STUDY_TZ,
) -> DataFrame:
    """Deduplicated posts inside ``[start, end)`` local time whose text matches a pattern."""
    deduped = first_delivery(posts.select("post_id", "user_id", "ts", "text", "repost_of", "received_at"))
    local = local_ts("ts", tz)
    kept = deduped.where(
        (local >= F.lit(start).cast("timestamp_ntz"))
        & (local < F.lit(end).cast("timestamp_ntz"))
        & any_pattern(F.col("text"), patterns)
    )
    return kept.select(
        "post_id",
        "user_id",
        "ts",
        F.to_date(local).alias("local_date"),
        "repost_of",
        F.col("repost_of").isNotNull().alias("is_repost"),
        "text",
    )


def _measures() -> list[Column]:
    return [
        F.count("*").alias("total"),
        F.count_if(F.col("is_repost")).alias("num_rt"),
        F.count_if(~F.col("is_repost")).alias("num_not_rt"),
        F.count_distinct(F.coalesce("repost_of", "post_id")).alias("num_unique"),
        F.count_distinct("user_id").alias("num_unique_users"),
    ]


def post_counts(matched: DataFrame, extra_keys=()) -> DataFrame:
    """The five measures at grains all, year and month (Sydney calendar).

    One grouping-sets aggregate; ``grain`` comes from ``grouping()`` of the
    calendar columns.  ``extra_keys`` (for example ``keyword``) is kept in
    every grouping set.
    """
    extra = list(extra_keys)
    dated = matched.select(
        *extra,
        F.year("local_date").cast("int").alias("year"),
        F.month("local_date").cast("int").alias("month"),
        "post_id",
        "user_id",
        "repost_of",
        "is_repost",
    )
    sets = [[F.col(c) for c in extra], [*[F.col(c) for c in extra], F.col("year")],
            [*[F.col(c) for c in extra], F.col("year"), F.col("month")]]
    out = dated.groupingSets(sets, *extra, "year", "month").agg(
        *_measures(),
        F.grouping("year").alias("_gy"),
        F.grouping("month").alias("_gm"),
    )
    grain = F.when(F.col("_gm") == 0, "month").when(F.col("_gy") == 0, "year").otherwise("all")
    return out.select(
        grain.alias("grain"), *extra, "year", "month", *[F.col(m).cast("long").alias(m) for m in _MEASURES]
    )


def monthly_counts(matched: DataFrame) -> DataFrame:
    """The five measures per Sydney calendar month."""
    return (
        matched.groupBy(F.year("local_date").cast("int").alias("year"), F.month("local_date").cast("int").alias("month"))
        .agg(*_measures())
        .select("year", "month", *[F.col(m).cast("long").alias(m) for m in _MEASURES])
    )


def approx_monthly_counts(matched: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Monthly counts with HyperLogLog++ estimates for the two distinct measures."""
    return (
        matched.groupBy(F.year("local_date").cast("int").alias("year"), F.month("local_date").cast("int").alias("month"))
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("is_repost")).alias("num_rt"),
            F.count_if(~F.col("is_repost")).alias("num_not_rt"),
            F.approx_count_distinct(F.coalesce("repost_of", "post_id"), rsd).alias("num_unique"),
            F.approx_count_distinct("user_id", rsd).alias("num_unique_users"),
        )
        .select("year", "month", *[F.col(m).cast("long").alias(m) for m in _MEASURES])
    )


def matched_keywords(text: Column, patterns: list[str] = BASIN_PATTERNS) -> Column:
    """Distinct lower-cased substrings matched by any pattern, left to right."""
    low = F.lower(text)
    per = [F.regexp_extract_all(low, F.lit("(" + p + ")"), 1) for p in patterns]
    return F.array_distinct(F.flatten(F.array(*per)))


def post_keyword_counts(matched: DataFrame, patterns: list[str] = BASIN_PATTERNS) -> DataFrame:
    """The five measures per matched keyword text, at the three grains."""
    exploded = matched.select("*", F.explode(matched_keywords(F.col("text"), patterns)).alias("keyword"))
    return post_counts(exploded, extra_keys=["keyword"])


def post_token_counts(matched: DataFrame) -> DataFrame:
    """Per Sydney month and token: posts and original posts containing it."""
    toks = F.array_distinct(F.transform(F.regexp_extract_all(F.col("text"), F.lit(STATS_TOKEN), 0), lambda x: F.lower(x)))
    exploded = matched.select(
        F.year("local_date").cast("int").alias("year"),
        F.month("local_date").cast("int").alias("month"),
        "is_repost",
        F.explode(toks).alias("t"),
    )
    return exploded.groupBy("year", "month", "t").agg(
        F.count("*").cast("long").alias("n_tweets"), F.count_if(~F.col("is_repost")).cast("long").alias("num_not_rt")
    )


def month_calendar(spark, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """First days of the months in ``[start, end)``: a generated dimension, one row per month."""
    last = (dt.date.fromisoformat(end) - dt.timedelta(days=1)).replace(day=1)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start).cast("date"), F.lit(last.isoformat()).cast("date"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    )


def volume_trend(monthly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Long monthly series 'all' and 'originals', zeros for empty months, with the grand total."""
    m = monthly.select(F.make_date("year", "month", F.lit(1)).alias("month_start"), "total", "num_not_rt")
    full = calendar.join(m, "month_start", "left").select(
        "month_start", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("num_not_rt", F.lit(0)).alias("num_not_rt")
    )
    grand = monthly.agg(F.coalesce(F.sum("total"), F.lit(0))).scalar()
    long = full.unpivot("month_start", ["total", "num_not_rt"], "series", "n")
    return long.select(
        "month_start",
        F.when(F.col("series") == "total", "all").otherwise("originals").alias("series"),
        F.col("n").cast("long").alias("n"),
        grand.cast("long").alias("grand_total"),
    )


def keyword_trends(token_counts: DataFrame, calendar: DataFrame, words: list[str]) -> DataFrame:
    """Monthly 'all' and 'originals' series for each chosen word, zeros included."""
    wl = [w.lower() for w in words]
    tc = token_counts.where(F.col("t").isin(wl)).select(
        F.make_date("year", "month", F.lit(1)).alias("month_start"), F.col("t").alias("word"), "n_tweets", "num_not_rt"
    )
    grid = calendar.select("month_start", F.explode(F.array(*[F.lit(w) for w in wl])).alias("word"))
    full = grid.join(tc, ["month_start", "word"], "left").select(
        "month_start",
        "word",
        F.coalesce("n_tweets", F.lit(0)).alias("n_tweets"),
        F.coalesce("num_not_rt", F.lit(0)).alias("num_not_rt"),
    )
    long = full.unpivot(["month_start", "word"], ["n_tweets", "num_not_rt"], "series", "n")
    return long.select(
        "month_start",
        "word",
        F.when(F.col("series") == "n_tweets", "all").otherwise("originals").alias("series"),
        F.col("n").cast("long").alias("n"),
    )

"""Social-post jobs: matching, counts, keyword and token series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigroup.operators import posts as ops
from lexigroup.operators import spread
from lexigroup.plans.shared import materialized
from lexigroup.sources.tables import read_table

# Words whose monthly series are reported.
TREND_WORDS = ["basin", "plan", "river", "water", "fair"]


def match_posts(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated posts in the study window that mention the basin."""
    return ops.match_posts(read_table(spark, root, "posts"))


def post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five measures overall, by year and by month (Sydney time)."""
    return ops.post_counts(match_posts(spark, root))


def post_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five measures per matched keyword text at the three grains."""
    return ops.post_keyword_counts(match_posts(spark, root))


def post_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and original posts containing each token, per month."""
    return ops.post_token_counts(match_posts(spark, root))


def volume_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly 'all' and 'originals' series with zeros and the grand total."""
    return ops.volume_trend(ops.monthly_counts(match_posts(spark, root)), ops.month_calendar(spark))


def keyword_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly series of posts containing each trend word."""
    return ops.keyword_trends(post_token_counts(spark, root), ops.month_calendar(spark), TREND_WORDS)


def approx_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts with approximate distinct measures."""
    return ops.approx_monthly_counts(match_posts(spark, root))


def _stored_matches(spark: SparkSession, root: str) -> DataFrame:
    """The matching posts, written once for jobs that read them several times."""
    return materialized(spark, root, "matched_posts", lambda: match_posts(spark, root))


def repost_reach(spark: SparkSession, root: str) -> DataFrame:
    """How far and how fast each reposted post spread, and how much of that one account drove."""
    return spread.repost_reach(_stored_matches(spark, root))


def volume_drivers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words that set each month's posts apart, and the month's most reposted post."""
    matched = _stored_matches(spark, root)
    return spread.volume_drivers(matched, ops.post_token_counts(matched), k)

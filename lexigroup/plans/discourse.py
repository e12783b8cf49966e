"""Jobs that compare speeches, news, posts and submissions by what they speak of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.operators import campaigns, discourse, web
from lexigroup.plans.articles import article_corpus
from lexigroup.plans.posts import match_posts
from lexigroup.sources.tables import read_table

# The words with which people speak of what is fair.
FAIRNESS_FAMILIES = {
    "fairness": ["fairness", "unfair", "unfairness", "unfairly", "fair"],
    "equity": ["equity", "equitable", "inequitable", "inequity", "unequitable"],
    "justice": ["justice", "injustice", "injustices", "unjust"],
}


def discourse_timeline(spark: SparkSession, root: str) -> DataFrame:
    """How many speeches, news articles and posts of each month speak of fairness, equity and justice."""
    pages = read_table(spark, root, "hansard_pages")
    speeches = pages.select("page_id", "date").join(web.html_to_text(pages, "page_html"), "page_id")
    sources = {"speeches": speeches, "articles": article_corpus(spark, root), "posts": match_posts(spark, root).withColumnRenamed("local_date", "date")}
    texts = [df.select(F.lit(name).alias("source"), "date", "text") for name, df in sources.items()]
    return discourse.word_timeline(texts[0].unionByName(texts[1]).unionByName(texts[2]), FAIRNESS_FAMILIES)


def campaign_letters(spark: SparkSession, root: str) -> DataFrame:
    """How much of each submitted file is wording that other files share."""
    return campaigns.campaign_letters(read_table(spark, root, "submission_files"))

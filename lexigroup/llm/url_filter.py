"""Allow or block web addresses by listed rules and by rules mined from labels.

Listed rules name a host and a path.  Addresses that none of them fits are
judged by association rules: FP-growth finds combinations of address tokens
that go with a bad label, and rules with enough bad examples and confidence
are joined with the addresses on one token each.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.llm.storage import ascii_lower, hash_pair, written
from lexigroup.session import broadcast_if_small

BAD = "label=bad"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query, fragment or end."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: parent domains, host labels, path segments, file type."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat(F.lit("domain="), F.array_join(F.slice(labels, i, F.size(labels)), ".")),
    )
    words = F.transform(F.filter(F.split(host, r"[.\-]"), lambda w: w != ""), lambda w: F.concat(F.lit("host="), w))
    segments = F.transform(
        F.filter(F.split(ascii_lower(path), r"[/._\-]+"), lambda w: w != ""), lambda w: F.concat(F.lit("path="), w)
    )
    return F.array_distinct(F.concat(F.when(host != "", domains).otherwise(F.array().cast("array<string>")), words, segments))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (size, rule, verdict), or null.

    ``rules`` holds (verdict, host, path) and is a short list kept by hand.
    A rule fits its host and all subdomains if the path starts with its path.
    """
    known = F.array(
        *(
            F.struct(
                F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"),
                F.lit(h).alias("host"), F.lit(p).alias("path"),
            )
            for v, h, p in rules
        )
    )
    fits = F.filter(
        known,
        lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"]),
    )
    return F.array_max(fits)


def tokens_apart(labelled: DataFrame, min_examples: int) -> DataFrame:
    """Groups of tokens that occur in exactly the same addresses: (item, tokens), named by the first of each.

    Left out are tokens with fewer than ``min_examples`` bad addresses, which
    no rule can need.
    """
    h1, h2 = (h.cast("decimal(20,0)") for h in hash_pair(F.col("tokens")))
    found = labelled.select("bad", h1.alias("h1"), h2.alias("h2"), F.explode("tokens").alias("token"))
    # Equal sums mean equal addresses, as a hash stands for all tokens of an address.
    places = found.groupBy("token").agg(F.count_if("bad").alias("bad"), F.count(F.lit(1)).alias("n"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2"))
    return places.where(F.col("bad") >= min_examples).groupBy("n", "h1", "h2").agg(
        F.min("token").alias("item"), F.sort_array(F.collect_list("token")).alias("tokens")
    ).select("item", "tokens")


def mine_rules(labelled: DataFrame, min_confidence: float = 0.7, min_examples: int = 20) -> DataFrame:
    """Association rules token groups -> bad label, as (groups, confidence, examples).

    ``labelled`` has ``tokens`` and the boolean ``bad``.  A rule needs a token
    of each of its groups.  Tokens that always occur together are one group, so
    that a long name costs no more than a word.  Left out are rules seen in
    fewer than ``min_examples`` bad addresses, at any number of labels, and
    those whose confidence a rule on fewer of the same groups reaches already.
    """
    spark = labelled.sparkSession
    rows = written(labelled.where("tokens is not null and size(tokens) > 0").withColumn("row", F.monotonically_increasing_id()), "labelled-addresses")
    groups = written(tokens_apart(rows, min_examples), "token-groups")
    items = broadcast_if_small(spark, groups.select("item", F.col("item").alias("token")))
    baskets = written(
        rows.select("row", "bad", F.explode("tokens").alias("token")).join(items, "token").groupBy("row", "bad")
        .agg(F.collect_list("item").alias("items")).select(F.when(F.col("bad"), F.concat("items", F.array(F.lit(BAD)))).otherwise(F.col("items")).alias("items")),
        "baskets",
    )
    total = baskets.count()
    # Half an example less, so that rounding never asks for one more.
    support = min(1.0, (min_examples - 0.5) / max(1, total))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    examples = F.round(F.col("support") * total).cast("long")
    rules = model.associationRules.where((F.col("consequent")[0] == BAD) & (examples >= min_examples)).select(
        F.sort_array("antecedent").alias("items"), "confidence", examples.alias("examples")
    )
    shorter = rules.select(F.col("items").alias("fewer"), F.col("confidence").alias("reached"), F.col("items")[0].alias("t"))
    longer = rules.where(F.size("items") > 1).select("items", "confidence", F.explode("items").alias("t"))
    implied = longer.join(shorter, "t").where(
        (F.size("fewer") < F.size("items")) & (F.size(F.array_except("fewer", "items")) == 0)
        & (F.col("reached") >= F.col("confidence"))
    )
    left = rules.join(implied.select("items").distinct(), "items", "left_anti")
    named = left.select("*", F.explode("items").alias("item")).join(broadcast_if_small(spark, groups), "item")
    return named.groupBy("items", "confidence", "examples").agg(F.sort_array(F.collect_list("tokens")).alias("groups")).drop("items")


def blocked_addresses(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct (host, path) of ``urls`` that have a token of each group of a rule.

    A rule is looked up by the tokens of its smallest group, of equal ones that
    with the longest token, which few addresses have.
    """
    longest = lambda g: F.array_max(F.transform(g, lambda t: F.length(t)))
    smallest = F.array_min(F.transform("groups", lambda g: F.struct(F.size(g).alias("size"), (-longest(g)).alias("length"), g.alias("tokens"))))
    keyed = broadcast_if_small(urls.sparkSession, rules.select(F.explode(smallest["tokens"]).alias("token"), "groups"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    found = urls.select("host", "path", tokens.alias("tokens")).select("*", F.explode("tokens").alias("token"))
    return found.join(keyed, "token").where(F.forall("groups", lambda g: F.arrays_overlap(g, "tokens"))).select("host", "path").distinct()


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: list[tuple[str, str, str]],
    min_confidence: float = 0.7,
    min_examples: int = 20,
) -> DataFrame:
    """Host, path, deciding rule and verdict for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; ``labelled`` needs ``url`` and the
    boolean ``bad``.  A listed rule decides where one fits.  Otherwise a mined
    rule whose tokens all occur in the address blocks it, and everything else
    is allowed.  A null url or one without ``://`` has an empty host and path
    and is allowed.  Other columns of ``pages`` come back unless they are named
    like a column of the result.
    """
    def parsed(df: DataFrame, *keep: Column) -> DataFrame:
        return df.select(*keep, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    examples = parsed(labelled.where("bad is not null"), F.col("bad"))
    mined = mine_rules(examples.select("bad", url_tokens(F.col("host"), F.col("path")).alias("tokens")), min_confidence, min_examples)
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row")
    urls = parsed(pages.select(row, "url"), F.col("row"))
    judged = urls.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    blocked = written(blocked_addresses(judged.where("listed is null"), written(mined, "address-rules")), "blocked-addresses")
    judged = judged.join(broadcast_if_small(pages.sparkSession, blocked.withColumn("hit", F.lit(True)), 200_000), ["host", "path"], "left")
    new = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("listed.rule"),
        "verdict": F.coalesce(F.col("listed.verdict"), F.when(F.col("hit"), F.lit("block")).otherwise(F.lit("allow"))),
    }
    kept = [F.col(f"row.`{c}`").alias(c) for c in pages.columns if c not in new]
    return judged.select(*kept, *(c.alias(n) for n, c in new.items()))

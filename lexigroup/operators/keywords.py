"""Keyword analyses built on keyness: top keywords, slices, hold-out folds,
group densities and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigroup.functions.stats import chi2_p_value
from lexigroup.operators.keyness import groups_per_slice, keyness
from lexigroup.operators.terms import ranked
from lexigroup.session import small_rows, small_values


def presence_weights(counts: DataFrame, group_col: str, min_docfreq: int, within=()) -> DataFrame:
    """Document presence summed per (group, feature), trimmed by document frequency.

    ``counts`` has one row per (document, feature) used, so presence is a
    row count; only (group, feature) partial counts shuffle.
    """
    within = list(within)
    a = counts.groupBy(*within, group_col, "feature").agg(F.count("*").alias("a"))
    return trim_by_docfreq(a, min_docfreq, within)


def trim_by_docfreq(a: DataFrame, min_docfreq: int, within=(), docfreq: DataFrame | None = None) -> DataFrame:
    """Keep features whose document frequency (per slice) is at least ``min_docfreq``.

    ``docfreq`` may be given as ``(*within, feature, docfreq)``; by default it
    is the sum of ``a`` over groups, which equals the document frequency
    when ``a`` is presence and each document has one group.
    """
    within = list(within)
    if docfreq is None:
        docfreq = a.groupBy(*within, "feature").agg(F.sum("a").alias("docfreq"))
    kept = docfreq.where(F.col("docfreq") >= min_docfreq).select(*within, "feature")
    return a.join(kept, [*within, "feature"], "left_semi")


def top_keywords(scores: DataFrame, group_col: str = "label", k: int = 50, within=(), with_p: bool = True) -> DataFrame:
    """The ``k`` highest chi2 per group; ties by feature; NULL chi2 last; rank 1..k."""
    within = list(within)
    out = ranked(
        scores,
        [*within, group_col],
        [F.col("chi2").desc_nulls_last(), F.col("feature").asc()],
        k,
    )
    if with_p and "p" not in out.columns:
        out = out.withColumn("p", chi2_p_value("chi2"))
    return out


def keyness_by_presence(counts: DataFrame, docs: DataFrame, group_col: str = "label", min_docfreq: int = 10) -> DataFrame:
    """Keyness of every kept feature for every group of ``docs`` on document presence."""
    weights = presence_weights(counts, group_col, min_docfreq)
    return keyness(weights, docs.select(group_col).distinct(), group_col)


def weights_by_variable(counts: DataFrame, variables, min_docfreq: int) -> DataFrame:
    """``(variable, weighting, grp, feature, a)``: document presence and occurrences of each kept feature.

    Documents are summed once, by all variables together; only these sums are
    shuffled and split by variable.
    """
    base = counts.groupBy(*variables, "feature").agg(F.count("*").alias("presence"), F.sum("n").alias("count"))
    docfreq = F.sum("presence").over(Window.partitionBy("feature"))
    kept = base.withColumn("docfreq", docfreq).where(F.col("docfreq") >= min_docfreq)
    each = F.array(*[
        F.struct(F.lit(v).alias("variable"), F.lit(w).alias("weighting"), F.col(v).cast("string").alias("grp"), F.col(w).cast("long").alias("a"))
        for v in variables for w in ("presence", "count")
    ])
    return kept.select("feature", F.inline(each)).groupBy("variable", "weighting", "grp", "feature").agg(F.sum("a").alias("a"))


def keyword_matrix(
    counts: DataFrame, docs: DataFrame, variables=("label", "collection"), min_docfreq: int = 10, k: int = 50
) -> DataFrame:
    """Keyness of every group of every variable under presence and count weights.

    The variable and the weighting become slice keys, so all four slices are
    scored in one keyness pass.  A feature is selected when its dense rank
    in some (slice, group) is at most ``k``; every slice's row is reported for
    selected features.
    """
    weights = weights_by_variable(counts, variables, min_docfreq)
    group_rows = None
    for v in variables:
        part = docs.select(F.lit(v).alias("variable"), F.col(v).cast("string").alias("grp")).distinct()
        group_rows = part if group_rows is None else group_rows.unionByName(part)
    groups = group_rows.select("variable", F.explode(F.array(F.lit("presence"), F.lit("count"))).alias("weighting"), "grp")
    scores = keyness(weights, groups, "grp", within=["variable", "weighting"], with_p=False)
    scored = ranked(
        scores,
        ["variable", "weighting", "grp"],
        [F.col("chi2").desc_nulls_last()],
        None,
        rank_col="dense_rank",
        ties="dense",
    )
    selected = scored.where(F.col("dense_rank") <= k).select("feature").distinct()
    return scored.join(selected, "feature", "left_semi").select(
        "variable", "weighting", "grp", "feature", "chi2", "dense_rank"
    )


def keyword_sensitivity(
    counts: DataFrame,
    docs: DataFrame,
    folds: DataFrame,
    group_col: str = "label",
    min_docfreq: int = 10,
    k: int = 10,
) -> DataFrame:
    """Top keywords with each fold of collections held out, beside the original.

    ``folds`` lists ``(fold, collection)`` pairs held out; a fold with no
    pairs (the original) is given as ``collection`` NULL.  Presence is
    counted once per (collection, group, feature); each fold then keeps the
    rows of the collections it does not hold out, so the fold becomes a
    slice key of one keyness pass rather than a loop of separate runs.
    """
    fold_rows = small_rows(folds.select("fold", "collection").distinct(), 100_000)
    fold_names = sorted({r["fold"] for r in fold_rows})
    held = {}
    for r in fold_rows:
        held.setdefault(r["fold"], set())
        if r["collection"] is not None:
            held[r["fold"]].add(r["collection"])
    collections = small_values(docs, "collection")
    keep_map = []
    for c in sorted(collections):
        kept_in = [f for f in sorted(fold_names) if c not in held[f]]
        keep_map += [F.lit(c), F.array(*[F.lit(f) for f in kept_in]) if kept_in else F.array().cast("array<string>")]
    folds_of = F.element_at(F.create_map(*keep_map), F.col("collection")) if keep_map else F.array().cast("array<string>")
    base = counts.groupBy("collection", group_col, "feature").agg(F.count("*").alias("a"))
    per_fold = (
        base.select(F.explode(folds_of).alias("fold"), group_col, "feature", "a")
        .groupBy("fold", group_col, "feature")
        .agg(F.sum("a").alias("a"))
    )
    weights = trim_by_docfreq(per_fold, min_docfreq, ["fold"])
    groups = (
        docs.select("collection", group_col).distinct()
        .select(F.explode(folds_of).alias("fold"), group_col)
        .distinct()
    )
    scores = keyness(weights, groups, group_col, within=["fold"], with_p=False)
    return top_keywords(scores, group_col, k, within=["fold"], with_p=False).select(
        "fold", group_col, "rank", "feature", "chi2"
    )


def keyword_density(counts: DataFrame, docs: DataFrame, words: DataFrame, group_col: str = "label") -> DataFrame:
    """Percentage of each group's documents that use each chosen word, zeros included.

    ``words`` is a small list (``word``, bounded by top-k x groups); count
    rows are filtered to those words before any shuffle, and the group x
    word grid comes from a literal list of the groups.  Group sizes count
    every document, empty ones included.
    """
    w = F.broadcast(words.select("word").distinct())
    used = (
        counts.select(group_col, F.col("feature").alias("word"))
        .join(w, "word", "left_semi")
        .groupBy(group_col, "word")
        .agg(F.count("*").alias("n_docs"))
    )
    sizes = docs.groupBy(group_col).agg(F.count("*").alias("_docs"))
    lookup = groups_per_slice(docs.select(group_col).distinct(), group_col)
    grid = words.select("word").distinct().withColumn(group_col, F.explode(lookup))
    return (
        grid.join(used, [group_col, "word"], "left")
        .join(F.broadcast(sizes), group_col, "left")
        .select(
            group_col,
            "word",
            F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
            (F.coalesce("n_docs", F.lit(0)) * 100.0 / F.col("_docs")).alias("pct"),
        )
    )


def salient_keywords(density: DataFrame, threshold: float = 20.0, group_col: str = "label") -> DataFrame:
    """All rows of words whose density reaches ``threshold`` in some group."""
    top = density.groupBy("word").agg(F.max("pct").alias("max_pct"))
    return (
        density.join(top.where(F.col("max_pct") >= threshold), "word")
        .select(group_col, "word", "pct", "max_pct")
    )


def keyword_profiles(
    density: DataFrame,
    selections: DataFrame,
    collocate_lists: DataFrame | None = None,
    group_col: str = "label",
) -> DataFrame:
    """Density of hand-picked words in every group, with own-group flag and order.

    ``selections`` holds ``(keyword_from, word, word_order)``; a word chosen
    by two groups repeats once per choosing group.  ``collocate_lists`` holds
    ``(label, keyword, collocates)``.
    """
    out = selections.join(density.select(group_col, "word", "pct"), "word", "inner").select(
        "keyword_from",
        "word",
        group_col,
        "pct",
        (F.col(group_col) == F.col("keyword_from")).alias("own"),
        F.col("word_order").cast("int").alias("word_order"),
    )
    if collocate_lists is None:
        return out.withColumn("collocates", F.lit(None).cast("string"))
    cl = collocate_lists.select(
        F.col(group_col).alias("keyword_from"), F.col("keyword").alias("word"), "collocates"
    ).distinct()
    return out.join(cl, ["keyword_from", "word"], "left")

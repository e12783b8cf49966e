"""Keyness: which features distinguish a group from all other groups.

One pass scores every group of every slice.  Weights are summed once per
``(slice, group, feature)``; "all other groups" is obtained by subtraction
from the feature's slice total, never by a loop over groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.functions.stats import chi2_p_value, chi2_signed
from lexigroup.session import small_rows

_SEP = "\u0001"


def _slice_key(within) -> Column:
    if not within:
        return F.lit("")
    return F.concat_ws(_SEP, *[F.col(c).cast("string") for c in within])


def groups_per_slice(groups: DataFrame, group_col: str, within=(), limit: int = 100_000) -> Column:
    """Literal lookup of the group list of each slice.

    Group lists are small dimension data (labels, collections, folds), so
    they are collected with a guard and turned into a literal map; the grid
    of groups x features is then an ``explode`` inside each feature row
    instead of a join.
    """
    within = list(within)
    rows = small_rows(groups.select(_slice_key(within).alias("_k"), F.col(group_col).alias("_g")).distinct(), limit)
    by_slice: dict[str, list[str]] = {}
    for r in rows:
        by_slice.setdefault(r["_k"], []).append(r["_g"])
    if not within:
        values = sorted(by_slice.get("", []), key=lambda v: (v is None, v))
        return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
    entries = []
    for k, values in sorted(by_slice.items()):
        entries += [F.lit(k), F.array(*[F.lit(v) for v in sorted(values, key=lambda v: (v is None, v))])]
    return F.element_at(F.create_map(*entries), _slice_key(within))


def keyness(
    weights: DataFrame,
    groups: DataFrame,
    group_col: str = "label",
    within=(),
    with_p: bool = True,
    max_groups: int = 100_000,
) -> DataFrame:
    """Signed chi-squared of every feature for every group against the rest.

    ``weights`` holds ``(*within, group_col, feature, a)`` already trimmed
    and weighted; ``groups`` lists ``(*within, group_col)`` — every group of
    the slice, also those without features.  Output has one row per
    ``(*within, group, feature)`` for every feature of the slice, zeros
    included, with ``n_target``, ``n_reference``, ``chi2`` and ``p``.

    Plan: the weights are checkpointed once (they feed two aggregates); the
    group totals are a small aggregate (groups x slices, gathered behind a
    guard) that becomes a literal map; one shuffle on ``(slice, feature)``
    gathers each feature's per-group weights, and every group of the slice
    is scored inside that row.  There is no join.
    """
    within = list(within)
    spark = weights.sparkSession
    w = weights.select(*within, group_col, "feature", F.col("a").cast("long").alias("a"))
    w = _checkpointed(w)
    key = _slice_key(within)
    totals = small_rows(
        w.groupBy(key.alias("_k"), F.col(group_col).alias("_g")).agg(F.sum("a").alias("_gt")), max_groups
    )
    group_total: dict[str, dict] = {}
    for r in totals:
        group_total.setdefault(r["_k"], {})[r["_g"]] = int(r["_gt"])
    group_rows = small_rows(groups.select(key.alias("_k"), F.col(group_col).alias("_g")).distinct(), max_groups)
    group_list: dict[str, list] = {}
    for r in group_rows:
        group_list.setdefault(r["_k"], []).append(r["_g"])
    entries = []
    for k in sorted(group_list):
        gs = sorted(group_list[k], key=lambda v: (v is None, v))
        gts = group_total.get(k, {})
        st = sum(gts.values())
        structs = [
            F.struct(F.lit(g).alias("g"), F.lit(gts.get(g, 0)).cast("long").alias("gt")) for g in gs
        ]
        entries += [F.lit(k), F.struct(F.array(*structs).alias("groups"), F.lit(st).cast("long").alias("st"))]
    if not entries:
        schema = ", ".join([*(f"{c} string" for c in within), f"{group_col} string", "feature string",
                            "chi2 double", "n_target bigint", "n_reference bigint"] + (["p double"] if with_p else []))
        return spark.createDataFrame([], schema)
    slice_info = F.element_at(F.create_map(*entries), key)
    per_feature = w.groupBy(*within, "feature").agg(
        F.sum("a").alias("_ft"),
        F.map_from_entries(F.collect_list(F.struct(F.col(group_col), F.col("a")))).alias("_amap"),
    )
    scored = per_feature.select(
        *within, "feature", "_ft", "_amap", slice_info.alias("_slice")
    ).select(
        *within, "feature", "_ft", "_amap", F.col("_slice.st").alias("_st"), F.explode("_slice.groups").alias("_grp")
    )
    a = F.coalesce(F.element_at(F.col("_amap"), F.col("_grp.g")), F.lit(0))
    b = F.col("_ft") - a
    c = F.col("_grp.gt") - a
    d = (F.col("_st") - F.col("_grp.gt")) - b
    out = scored.select(
        *within,
        F.col("_grp.g").alias(group_col),
        "feature",
        chi2_signed(a, b, c, d).alias("chi2"),
        a.cast("long").alias("n_target"),
        b.cast("long").alias("n_reference"),
    )
    if with_p:
        out = out.withColumn("p", chi2_p_value("chi2"))
    return out


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder."""
    from lexigroup.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return df.checkpoint(eager=True)

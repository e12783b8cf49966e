"""Label sheet handling: wide priority columns to long labels, and back.

A person fills in one priority (1-3) per stakeholder label for each
submission.  The sheet is dirty, so every cell is judged: values outside
1-3 are rejected, and a priority already used by an earlier column of the
same row is rejected, earlier columns winning.  A row left entirely blank
gets the fallback label at priority 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigroup.schemas import FALLBACK_LABEL, LABEL_COLUMNS

SHEET_KEY = ["collection", "submission_id"]


def labels_to_long(sheet: DataFrame, label_cols: list[str] = LABEL_COLUMNS, keep=()) -> DataFrame:
    """One row per non-null label cell of each distinct sheet row, with status.

    The status of a cell is decided inside its row with array functions, so
    there is no shuffle beyond the de-duplication of repeated sheet rows.
    ``keep`` names extra columns carried to the output.
    """
    keep = list(keep)
    rows = sheet.distinct()
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("priority")) for c in label_cols])
    vals = F.array(*[F.col(c) for c in label_cols])
    exploded = rows.select(
        *SHEET_KEY,
        *keep,
        vals.alias("_vals"),
        F.posexplode(cells).alias("_i", "_cell"),
    ).where(F.col("_cell.priority").isNotNull())
    in_range = F.col("_cell.priority").between(1, 3)
    earlier = F.slice(F.col("_vals"), F.lit(1), F.col("_i"))
    repeated = F.exists(earlier, lambda v: v == F.col("_cell.priority"))
    status = F.when(~in_range, F.lit("out_of_range")).when(repeated, F.lit("repeated_priority")).otherwise(
        F.lit("accepted")
    )
    long = exploded.select(
        *SHEET_KEY,
        *keep,
        F.col("_cell.label").alias("label"),
        F.col("_cell.priority").cast("int").alias("priority"),
        status.alias("status"),
    )
    all_blank = F.forall(vals, lambda v: v.isNull())
    fallback = rows.where(all_blank).select(
        *SHEET_KEY,
        *keep,
        F.lit(FALLBACK_LABEL).alias("label"),
        F.lit(1).cast("int").alias("priority"),
        F.lit("accepted").alias("status"),
    )
    return long.unionByName(fallback)


def conflicting_keys(sheet: DataFrame) -> DataFrame:
    """Sheet keys entered twice with different values (exact repeats excluded)."""
    return (
        sheet.distinct()
        .groupBy(*SHEET_KEY)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def import_labels(sheet: DataFrame, label_cols: list[str] = LABEL_COLUMNS) -> dict[str, DataFrame]:
    """Accepted long labels and a rejects table (key, column, value, reason).

    A key with differing sheet rows is rejected whole as ``duplicate_key``.
    """
    bad = conflicting_keys(sheet).select(*SHEET_KEY)
    clean = sheet.join(bad, SHEET_KEY, "left_anti")
    long = labels_to_long(clean, label_cols)
    accepted = long.where(F.col("status") == "accepted").select(*SHEET_KEY, "label", "priority")
    cell_rejects = long.where(F.col("status") != "accepted").select(
        *SHEET_KEY,
        F.col("label").alias("column"),
        F.col("priority").cast("string").alias("value"),
        F.col("status").alias("reason"),
    )
    key_rejects = bad.select(
        *SHEET_KEY,
        F.lit(None).cast("string").alias("column"),
        F.lit(None).cast("string").alias("value"),
        F.lit("duplicate_key").alias("reason"),
    )
    return {"labels": accepted, "rejects": cell_rejects.unionByName(key_rejects)}


def wide_labels(accepted: DataFrame, label_cols: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Accepted long labels back to one row per key with ten label columns."""
    all_cols = [*label_cols, FALLBACK_LABEL]
    return (
        accepted.groupBy(*SHEET_KEY)
        .pivot("label", all_cols)
        .agg(F.first("priority"))
        .select(*SHEET_KEY, *[F.col(c).cast("int").alias(c) for c in all_cols])
    )


def apply_labels(documents: DataFrame, accepted: DataFrame, label_cols: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Set the label columns of documents from accepted labels.

    Documents with no accepted sheet row keep NULL in all ten columns; sheet
    rows for unknown documents are ignored.  Other columns are unchanged.
    """
    wide = wide_labels(accepted, label_cols).withColumnRenamed("submission_id", "id")
    base = documents.drop(*[c for c in [*label_cols, FALLBACK_LABEL] if c in documents.columns])
    return base.join(wide, ["collection", "id"], "left")


def primary_labels(accepted: DataFrame) -> DataFrame:
    """The priority-1 label of each key (unique by the sheet rules)."""
    return accepted.where(F.col("priority") == 1).select(
        "collection", F.col("submission_id").alias("id"), "label"
    )

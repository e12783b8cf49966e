"""Jobs that build, label, check and export the corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.functions.text import fold_quotes, normalise_author as normalise_author_col
from lexigroup.operators import labels as lab
from lexigroup.operators import prepare as prep
from lexigroup.schemas import FALLBACK_LABEL, KNOWN_FORMATS, LABEL_COLUMNS
from lexigroup.session import small_values, work_path
from lexigroup.sources import sinks
from lexigroup.sources.tables import read_table
from lexigroup.sources.versions import VersionedTables


def _documents(spark: SparkSession, root: str, collections=None) -> dict[str, DataFrame]:
    return prep.build_documents(
        read_table(spark, root, "manifest_rows"),
        read_table(spark, root, "page_blocks"),
        read_table(spark, root, "inquiry_catalogue"),
        collections,
    )


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Built documents (lazy, not written), all collections."""
    return _documents(spark, root)["documents"]


def corpus_tables(spark: SparkSession, root: str) -> VersionedTables:
    """The stored corpus: ``documents``, the manifest ``quarantine`` and the log of ``drops``."""
    return VersionedTables(spark, work_path(spark, root, "corpus"))


#: Name under which this module writes to the stored corpus; speeches have their own.
WRITER = "manifests"
ALL_LABELS = [*LABEL_COLUMNS, FALLBACK_LABEL]


def build_corpus(spark: SparkSession, root: str, collections: list[str] | None = None) -> DataFrame:
    """Build one document per valid submission and store the corpus tables.

    Stores ``documents``, the manifest quarantine and the boilerplate drop log
    as one new version.  With ``collections`` only these are replaced; one
    without valid records disappears.  The label columns of new documents are
    empty until ``refresh_labels``.  A rerun on the same input stores the same
    rows, and a stopped run leaves the version before it in use.
    """
    parts = _documents(spark, root, collections)
    tables = corpus_tables(spark, root)
    tables.write(
        {
            "documents": parts["documents"].select("*", *(F.lit(None).cast("int").alias(c) for c in ALL_LABELS)),
            "quarantine": parts["quarantine"],
            "drops": parts["drops"].select("collection", "submission_id", "page", "block_no", "reason", "text"),
        },
        WRITER,
        collections,
    )
    stored = tables.read("documents", writer=WRITER)
    if collections is not None:
        stored = stored.where(F.col("collection").isin(collections))
    return stored.select(*prep.DOCUMENT_COLUMNS)


def correct_corpus(tables: VersionedTables, manifest: DataFrame, blocks: DataFrame, catalogue: DataFrame, overrides: DataFrame) -> int:
    """Store a version of ``documents`` after corrections to manifest records; returns its number.

    Only the submissions with a correction are assembled again.
    """
    keys = overrides.select(*prep.KEY).distinct()
    corrected = prep.replace_fields(manifest.join(keys, prep.KEY, "left_semi"), overrides)
    of_keys = blocks.join(keys.withColumnRenamed("id", "submission_id"), ["collection", "submission_id"], "left_semi")
    new = prep.build_documents(corrected, of_keys, catalogue)["documents"]
    same = tables.read("documents", writer=WRITER).join(keys, prep.KEY, "left_anti")
    return tables.write({"documents": same.unionByName(new)}, WRITER)


def document_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Documents that only one of two versions has, or that differ in one of ``columns``.

    Texts are compared by digest, so only these travel.
    """
    def digests(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(*(F.sha2(F.col(c).cast("binary"), 256).alias(c) for c in columns))
        return df.select(*prep.KEY, values.alias(name), F.char_length("text").cast("long").alias(f"chars_{name}"))

    both = digests(before, "before").join(digests(after, "after"), prep.KEY, "full")
    known = F.col("before").isNotNull() & F.col("after").isNotNull()
    differ = F.array_compact(F.array(*(F.when(known & ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns)))
    change = F.when(F.col("before").isNull(), F.lit("added")).when(F.col("after").isNull(), F.lit("removed")).when(F.size(differ) > 0, F.lit("changed"))
    return both.select(*prep.KEY, change.alias("change"), differ.alias("changed_columns"), "chars_before", "chars_after").where("change is not null")


def corpus_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the corrections in ``manifest_overrides`` change: documents added, removed and changed.

    Stores the corpus before and after the corrections as two versions of a
    table of its own, so that the corpus in use waits for someone to look at
    the changes.
    """
    tables = VersionedTables(spark, work_path(spark, root, "corrected_corpus"))
    manifest, blocks, catalogue = (read_table(spark, root, t) for t in ("manifest_rows", "page_blocks", "inquiry_catalogue"))
    first = tables.write({"documents": documents(spark, root)}, WRITER)
    second = correct_corpus(tables, manifest, blocks, catalogue, read_table(spark, root, "manifest_overrides"))
    return document_changes(tables.read("documents", first), tables.read("documents", second), ["url", "format", "text"])


def assemble_text(spark: SparkSession, root: str) -> DataFrame:
    """Assembled text of every valid manifest key."""
    return documents(spark, root).select("collection", "id", "text")


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of documents with exactly one distinct manifest record, inside its page range."""
    records = prep.single_records(read_table(spark, root, "manifest_rows"))
    return prep.filter_pages(read_table(spark, root, "page_blocks"), records).select(
        "collection", "submission_id", "page", "block_no", "channel", "image_id", "text"
    )


def strip_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Drop decisions for every digital-text block (the drop log, with kept rows)."""
    out = prep.strip_boilerplate(
        read_table(spark, root, "page_blocks"), read_table(spark, root, "inquiry_catalogue")
    )
    return out.select("collection", "submission_id", "page", "block_no", "dropped", "reason")


def dedupe_images(spark: SparkSession, root: str) -> DataFrame:
    """First occurrence of each embedded image within a document."""
    return prep.dedupe_images(filter_pages(spark, root)).select(
        "collection", "submission_id", "image_id", "page", "block_no", "text"
    )


def normalise_author(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct submitter with one leading honorific removed."""
    return (
        read_table(spark, root, "manifest_rows")
        .select("submitter")
        .distinct()
        .select("submitter", normalise_author_col("submitter").alias("author_normalised"))
    )


def labels_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Every label cell of the sheet with its status."""
    return lab.labels_to_long(read_table(spark, root, "label_sheet"))


def import_labels(spark: SparkSession, root: str) -> DataFrame:
    """Accepted labels of the sheet; writes document_labels and the rejects."""
    parts = lab.import_labels(read_table(spark, root, "label_sheet"))
    out = work_path(spark, root, "labels")
    parts["labels"].write.mode("overwrite").parquet(f"{out}/document_labels")
    parts["rejects"].write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/document_labels").select("collection", "submission_id", "label", "priority")


def accepted_labels(spark: SparkSession, root: str) -> DataFrame:
    return lab.import_labels(read_table(spark, root, "label_sheet"))["labels"]


def refresh_labels(spark: SparkSession, root: str) -> DataFrame:
    """Set the label columns of the stored documents from the sheet.

    Starts from the documents of ``build_corpus``, which runs first if nothing
    is stored.  Texts are taken over as they are, and only collections in which
    a label changes are written anew.
    """
    tables = corpus_tables(spark, root)
    if not tables.version:
        build_corpus(spark, root)
    docs = tables.read("documents", writer=WRITER)
    labelled = lab.apply_labels(docs, accepted_labels(spark, root)).select(*docs.columns)
    labels = F.struct(*ALL_LABELS)
    old = docs.select(*prep.KEY, labels.alias("old"))
    differ = labelled.select(*prep.KEY, labels.alias("new")).join(old, prep.KEY).where("not (old <=> new)")
    changed = small_values(differ, "collection")
    if changed:
        tables.write({"documents": labelled.where(F.col("collection").isin(changed))}, WRITER, changed)
    return tables.read("documents", writer=WRITER).select("collection", "id", *ALL_LABELS)


def labelled_corpus_from(docs: DataFrame, accepted: DataFrame) -> DataFrame:
    primary = lab.primary_labels(accepted)
    return docs.join(primary, ["collection", "id"], "inner").select(
        F.concat_ws(" ", "collection", "id").alias("doc_id"),
        "collection",
        "name",
        "context",
        "label",
        "author_normalised",
        fold_quotes("text").alias("text"),
    )


def labelled_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Documents with a primary label: the common input of the analyses."""
    return labelled_corpus_from(documents(spark, root), accepted_labels(spark, root))


def export_label_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The sheet people fill in, sorted by normalised author; written as one quoted CSV."""
    docs = documents(spark, root)
    labelled = lab.apply_labels(docs, accepted_labels(spark, root))
    sheet = labelled.select(
        "collection",
        F.col("id").alias("submission_id"),
        F.when(F.col("format") == "", F.concat_ws("/", "collection", "id"))
        .otherwise(F.concat(F.col("collection"), F.lit("/"), F.col("id"), F.lit("."), F.col("format")))
        .alias("filepath"),
        "url",
        F.col("author").alias("submitter"),
        F.col("author_normalised").alias("submitter_normalised"),
        F.lit(None).cast("string").alias("submitter_canonical"),
        *LABEL_COLUMNS,
    ).orderBy("submitter_normalised", "collection", "submission_id")
    out = work_path(spark, root, "exports", "label_sheet")
    sinks.write_single_csv(sheet, out, replace=True)
    return sheet


def pending_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Submissions still to download: URL given, not skipped, no blocks yet."""
    return prep.pending_fetches(read_table(spark, root, "manifest_rows"), read_table(spark, root, "page_blocks"))


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The standard seven-column manifest, one quoted CSV per collection."""
    rows = read_table(spark, root, "manifest_rows").distinct()
    out = work_path(spark, root, "exports", "manifests")
    sinks.write_manifest(rows, out, replace=True)
    return rows.select(
        "collection", "id", "submitter", "submission_url", "format", "attachment_urls", "page_start", "page_end"
    )


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents by collection name and label, with Total rows and columns."""
    corpus = labelled_corpus(spark, root)
    counted = corpus.groupBy("name", "label").agg(F.count("*").alias("n"))
    return summary_with_totals(counted)


def summary_with_totals(counted: DataFrame) -> DataFrame:
    """Add ``Total`` rows and columns to (name, label, n) counts; no grand total."""
    by_name = counted.groupBy("name").agg(F.sum("n").alias("n")).withColumn("label", F.lit("Total"))
    by_label = counted.groupBy("label").agg(F.sum("n").alias("n")).withColumn("name", F.lit("Total"))
    return reduce(
        DataFrame.unionByName,
        [counted, by_name, by_label],
    ).select("name", "label", F.col("n").cast("long").alias("n"))


def validate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every rule violation in manifests, blocks and the label sheet."""
    return validate_tables(
        read_table(spark, root, "manifest_rows"),
        read_table(spark, root, "page_blocks"),
        read_table(spark, root, "label_sheet"),
        read_table(spark, root, "inquiry_catalogue"),
    )


def validate_tables(manifest: DataFrame, blocks: DataFrame, sheet: DataFrame, catalogue: DataFrame) -> DataFrame:
    key = F.concat_ws(" ", "collection", "id")
    cols = ["rule", "source_table", "key", "detail", "n"]

    def rows_by_key(df: DataFrame, k: list[str]) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("_copies")).groupBy(*k).agg(
            F.count("*").alias("_distinct"), F.sum("_copies").alias("_rows")
        )

    # Keys with differing records, and keys whose only problem is exact repeats.
    m = rows_by_key(manifest, ["collection", "id"])
    dup_m = m.where(F.col("_distinct") > 1).select(
        F.lit("duplicate_key").alias("rule"), F.lit("manifest_rows").alias("source_table"), key.alias("key"),
        F.lit(None).cast("string").alias("detail"), F.col("_rows").alias("n"),
    )
    rep_m = m.where((F.col("_distinct") == 1) & (F.col("_rows") > 1)).select(
        F.lit("repeated_row").alias("rule"), F.lit("manifest_rows").alias("source_table"), key.alias("key"),
        F.lit(None).cast("string").alias("detail"), F.col("_rows").alias("n"),
    )
    s = rows_by_key(sheet, ["collection", "submission_id"])
    skey = F.concat_ws(" ", "collection", "submission_id")
    dup_s = s.where(F.col("_distinct") > 1).select(
        F.lit("duplicate_key").alias("rule"), F.lit("label_sheet").alias("source_table"), skey.alias("key"),
        F.lit(None).cast("string").alias("detail"), F.col("_rows").alias("n"),
    )
    rep_s = s.where((F.col("_distinct") == 1) & (F.col("_rows") > 1)).select(
        F.lit("repeated_row").alias("rule"), F.lit("label_sheet").alias("source_table"), skey.alias("key"),
        F.lit(None).cast("string").alias("detail"), F.col("_rows").alias("n"),
    )
    fmt = manifest.where(~F.col("format").isin(KNOWN_FORMATS)).groupBy("collection", "id", "format").agg(
        F.count("*").alias("n")
    ).select(
        F.lit("unknown_format").alias("rule"), F.lit("manifest_rows").alias("source_table"), key.alias("key"),
        F.col("format").alias("detail"), "n",
    )
    known = F.broadcast(catalogue.select("collection").distinct())
    unk_m = manifest.join(known, "collection", "left_anti").groupBy("collection", "id").agg(
        F.count("*").alias("n")
    ).select(
        F.lit("unknown_collection").alias("rule"), F.lit("manifest_rows").alias("source_table"), key.alias("key"),
        F.col("collection").alias("detail"), "n",
    )
    unk_b = blocks.join(known, "collection", "left_anti").groupBy("collection", "submission_id").agg(
        F.count("*").alias("n")
    ).select(
        F.lit("unknown_collection").alias("rule"), F.lit("page_blocks").alias("source_table"), skey.alias("key"),
        F.col("collection").alias("detail"), "n",
    )
    unk_s = sheet.join(known, "collection", "left_anti").groupBy("collection", "submission_id").agg(
        F.count("*").alias("n")
    ).select(
        F.lit("unknown_collection").alias("rule"), F.lit("label_sheet").alias("source_table"), skey.alias("key"),
        F.col("collection").alias("detail"), "n",
    )
    listed = manifest.select("collection", F.col("id").alias("submission_id")).distinct()
    orphan = blocks.join(listed, ["collection", "submission_id"], "left_anti").groupBy(
        "collection", "submission_id"
    ).agg(F.count("*").alias("n")).select(
        F.lit("orphan_block").alias("rule"), F.lit("page_blocks").alias("source_table"), skey.alias("key"),
        F.lit(None).cast("string").alias("detail"), "n",
    )
    decode = blocks.where(F.col("error").isNotNull()).groupBy("collection", "submission_id", "error").agg(
        F.count("*").alias("n")
    ).select(
        F.lit("decode_error").alias("rule"), F.lit("page_blocks").alias("source_table"), skey.alias("key"),
        F.col("error").alias("detail"), "n",
    )
    bad_range = (F.col("page_start") > F.col("page_end")) | (F.col("page_start") < 0) | (F.col("page_end") < 0)
    pages = manifest.where(bad_range).withColumn(
        "detail", F.concat_ws("-", F.col("page_start").cast("string"), F.col("page_end").cast("string"))
    ).groupBy("collection", "id", "detail").agg(F.count("*").alias("n")).select(
        F.lit("bad_page_range").alias("rule"), F.lit("manifest_rows").alias("source_table"), key.alias("key"),
        "detail", "n",
    )
    # Cell rules are judged once per distinct sheet row; n counts the input
    # rows (copies included) that show a given offending value.
    copies = sheet.groupBy(*sheet.columns).agg(F.count("*").alias("_copies"))
    row_id = F.sha2(F.to_json(F.struct(*[F.col(c) for c in sheet.columns])), 256)
    with_id = copies.withColumn("_row", row_id)
    cells = lab.labels_to_long(with_id.drop("_copies"), keep=["_row"])
    bad = cells.where(F.col("status").isin("out_of_range", "repeated_priority")).select(
        "_row", "status", "collection", "submission_id", F.col("priority").cast("string").alias("detail")
    ).distinct()
    sheet_rules = bad.join(with_id.select("_row", "_copies"), "_row").groupBy(
        "status", "collection", "submission_id", "detail"
    ).agg(F.sum("_copies").alias("n")).select(
        F.col("status").alias("rule"), F.lit("label_sheet").alias("source_table"), skey.alias("key"),
        "detail", F.col("n").cast("long").alias("n"),
    )
    parts = [dup_m, rep_m, dup_s, rep_s, fmt, unk_m, unk_b, unk_s, orphan, decode, pages, sheet_rules]
    out = reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])
    return out.select("rule", "source_table", "key", "detail", F.col("n").cast("long").alias("n"))


__all__ = [
    "build_corpus", "corpus_changes", "import_labels", "refresh_labels", "validate_corpus", "labelled_corpus",
    "export_label_sheet", "pending_fetches", "export_manifest", "corpus_summary", "normalise_author",
    "assemble_text", "filter_pages", "strip_boilerplate", "dedupe_images", "labels_to_long",
]

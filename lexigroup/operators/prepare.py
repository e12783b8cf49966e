"""Corpus preparation: manifests and page blocks into documents.

The stages follow the way a submission becomes text: validate the manifest,
keep blocks inside the listed page range, drop boilerplate and image
placeholders, keep the first copy of each embedded image, then join the
kept blocks of the channels the format calls for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.functions.text import normalise_author, strip_ws
from lexigroup.schemas import (
    CHANNEL_ORDER,
    DEFAULT_PAGE_END,
    EMPTY_TEXT_FORMATS,
    FORMAT_CHANNELS,
    KNOWN_FORMATS,
)
from lexigroup.session import small_rows

KEY = ["collection", "id"]
BLOCK_KEY = ["collection", "submission_id"]
_RECORD_COLS = ["submitter", "submission_url", "format", "attachment_urls", "page_start", "page_end"]


def manifest_records(manifest: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split manifest rows into one valid record per key and a quarantine.

    Exact repeats count once.  A key with two differing records is
    quarantined as ``duplicate_key``; a format outside the known list as
    ``unknown_format``; a collection missing from the catalogue as
    ``unknown_collection``.  One shuffle on the key; records per key are few.
    """
    grouped = manifest.groupBy(*KEY).agg(
        F.collect_set(F.struct(*_RECORD_COLS)).alias("records"),
    )
    known = catalogue.select("collection").distinct().withColumn("_in_catalogue", F.lit(True))
    grouped = grouped.join(F.broadcast(known), "collection", "left")
    single = F.size("records") == 1
    first = F.col("records")[0]
    fmt_ok = first["format"].isin(KNOWN_FORMATS)
    reason = (
        F.when(F.col("_in_catalogue").isNull(), F.lit("unknown_collection"))
        .when(~single, F.lit("duplicate_key"))
        .when(~fmt_ok, F.lit("unknown_format"))
    )
    tagged = grouped.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(*KEY, *[first[c].alias(c) for c in _RECORD_COLS])
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        *KEY, "reason", F.explode("records").alias("record")
    ).select(*KEY, "reason", *[F.col("record")[c].alias(c) for c in _RECORD_COLS])
    return valid, quarantine


def single_records(manifest: DataFrame) -> DataFrame:
    """Keys listed with exactly one distinct record (exact repeats count once)."""
    grouped = manifest.groupBy(*KEY).agg(F.collect_set(F.struct(*_RECORD_COLS)).alias("records"))
    return grouped.where(F.size("records") == 1).select(*KEY, *[F.col("records")[0][c].alias(c) for c in _RECORD_COLS])


def page_bounds(records: DataFrame) -> DataFrame:
    """Page range of each valid record: 0-based, inclusive, defaults 0 and 2^32."""
    return records.select(
        F.col("collection"),
        F.col("id").alias("submission_id"),
        F.coalesce(F.col("page_start"), F.lit(0)).alias("_start"),
        F.coalesce(F.col("page_end"), F.lit(DEFAULT_PAGE_END)).alias("_end"),
    )


def filter_pages(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Blocks of valid documents whose page lies inside the listed range.

    An equi-join on the document key with a range condition; blocks of
    documents that are missing or quarantined drop out.
    """
    bounds = page_bounds(records)
    return (
        blocks.join(bounds, BLOCK_KEY, "inner")
        .where(F.col("page").between(F.col("_start"), F.col("_end")))
        .drop("_start", "_end")
    )


def _boilerplate_match(catalogue: DataFrame, text: Column) -> Column:
    """True when ``text`` starts with its collection's boilerplate pattern.

    The catalogue is a small fixed table, so its patterns become literals in
    one CASE expression: each compiles once instead of once per row.
    """
    rows = small_rows(catalogue.select("collection", "boilerplate_regex").distinct(), 10_000)
    expr = None
    for r in rows:
        rx = r["boilerplate_regex"]
        if rx is None or rx == "":
            continue
        cond = F.col("collection") == F.lit(r["collection"])
        hit = text.rlike("^(?:" + rx + ")")
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    if expr is None:
        return F.lit(False)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def strip_boilerplate(blocks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Flag digital-text blocks to drop, with the reason.

    ``image`` when the text is an image placeholder, ``boilerplate`` when the
    trimmed text starts with the collection's pattern (applied as given);
    other blocks keep ``dropped = false``.  OCR channels are not listed.
    """
    digital = blocks.where((F.col("channel") == "text") & F.col("text").isNotNull())
    is_image = F.col("text").startswith("<image:")
    is_boiler = _boilerplate_match(catalogue, strip_ws("text"))
    reason = F.when(is_image, F.lit("image")).when(is_boiler, F.lit("boilerplate"))
    return digital.withColumn("reason", reason).withColumn("dropped", F.col("reason").isNotNull())


def dedupe_images(blocks: DataFrame) -> DataFrame:
    """Keep the first occurrence (page, then block) of each image per document.

    An aggregate with ``min(struct)`` rather than a window: partial
    aggregation collapses a logo repeated on every page before the shuffle,
    so a long document does not land whole in one task.  Rows without an
    image id are all kept.
    """
    ocr = blocks.where(F.col("channel") == "image_ocr")
    with_id = ocr.where(F.col("image_id").isNotNull())
    first = (
        with_id.groupBy(*BLOCK_KEY, "image_id")
        .agg(F.min(F.struct("page", "block_no", "text")).alias("_first"))
        .select(*BLOCK_KEY, "image_id", "_first.page", "_first.block_no", "_first.text")
    )
    no_id = ocr.where(F.col("image_id").isNull()).select(*BLOCK_KEY, "image_id", "page", "block_no", "text")
    return first.unionByName(no_id)


def _channel_allowed(fmt: Column, channel: Column) -> Column:
    cond = None
    for f, channels in FORMAT_CHANNELS.items():
        c = (fmt == f) & channel.isin(channels)
        cond = c if cond is None else (cond | c)
    return cond


def kept_blocks(blocks: DataFrame, records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The blocks that make up each document's text.

    Distinct blocks with text, inside the page range, not boilerplate, first
    copy of each image, and of a channel the document's format uses.
    """
    b = blocks.where(F.col("text").isNotNull()).distinct()
    fmt = records.select(
        "collection", F.col("id").alias("submission_id"), "format", "submission_url"
    ).where(~F.col("format").isin(EMPTY_TEXT_FORMATS) & (F.col("submission_url") != ""))
    b = filter_pages(b, records).join(fmt, BLOCK_KEY, "inner")
    b = b.where(_channel_allowed(F.col("format"), F.col("channel")))
    text_blocks = strip_boilerplate(b.where(F.col("channel") == "text"), catalogue).where(~F.col("dropped"))
    image_blocks = dedupe_images(b).withColumn("channel", F.lit("image_ocr"))
    page_blocks = b.where(F.col("channel") == "page_ocr")
    cols = [*BLOCK_KEY, "page", "block_no", "channel", "text"]
    return reduce(
        DataFrame.unionByName,
        [text_blocks.select(*cols), image_blocks.select(*cols), page_blocks.select(*cols)],
    )


def _channel_rank(c: Column) -> Column:
    expr = None
    for name, rank in CHANNEL_ORDER.items():
        expr = F.when(c == name, rank) if expr is None else expr.when(c == name, rank)
    return expr.otherwise(len(CHANNEL_ORDER))


def page_texts(blocks: DataFrame) -> DataFrame:
    """Join kept blocks into one text per page, in reading order.

    Order is text before image OCR, then block number.  Pages are bounded
    in size, so this aggregate never gathers a whole long document.
    """
    ordered = blocks.withColumn("_rank", _channel_rank(F.col("channel")))
    return ordered.groupBy(*BLOCK_KEY, "page").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "block_no", "text"))).alias("_parts"),
    ).select(
        *BLOCK_KEY,
        "page",
        F.array_join(F.transform("_parts", lambda x: x["text"]), " ").alias("page_text"),
        F.size("_parts").alias("n"),
    )


def assemble_text(blocks: DataFrame) -> DataFrame:
    """Join kept blocks into one text per document, in reading order.

    Order is page, then digital text before image OCR, then block number.
    Two stages: blocks are joined per page first, which spreads a very long
    document over many tasks, and only the page strings are gathered per
    document.
    """
    pages = page_texts(blocks)
    return pages.groupBy(*BLOCK_KEY).agg(
        F.array_sort(F.collect_list(F.struct("page", "page_text"))).alias("_pages"),
        F.sum("n").alias("n_blocks"),
    ).select(
        F.col("collection"),
        F.col("submission_id").alias("id"),
        F.array_join(F.transform("_pages", lambda x: x["page_text"]), " ").alias("text"),
        F.col("n_blocks").cast("long").alias("n_blocks"),
    )


def labelled_pages(manifest: DataFrame, blocks: DataFrame, catalogue: DataFrame, primary: DataFrame) -> DataFrame:
    """Page texts of labelled documents: ``(doc_id, label, collection, page, text)``.

    The same blocks, order and apostrophe folding as the labelled corpus,
    kept one row per page.  Joining the pages with single spaces gives the
    document text, and no token spans a space, so tokens of the pages in
    page order are the tokens of the document.
    """
    records, _ = manifest_records(manifest, catalogue)
    pages = page_texts(kept_blocks(blocks, records, catalogue))
    labels = primary.select("collection", F.col("id").alias("submission_id"), "label")
    return pages.join(labels, BLOCK_KEY, "inner").select(
        F.concat_ws(" ", "collection", "submission_id").alias("doc_id"),
        "label",
        "collection",
        "page",
        F.translate("page_text", "\u2019", "'").alias("text"),
    )


def build_documents(
    manifest: DataFrame,
    blocks: DataFrame,
    catalogue: DataFrame,
    collections: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Documents with assembled text, plus the quarantine and the drop log.

    Returns ``documents`` (one row per valid manifest key), ``quarantine``
    (invalid manifest records with a reason) and ``drops`` (digital blocks
    dropped as placeholders or boilerplate).
    """
    if collections is not None:
        manifest = manifest.where(F.col("collection").isin(collections))
        blocks = blocks.where(F.col("collection").isin(collections))
        catalogue = catalogue.where(F.col("collection").isin(collections))
    records, quarantine = manifest_records(manifest, catalogue)
    kept = kept_blocks(blocks, records, catalogue)
    texts = assemble_text(kept)
    cat = F.broadcast(catalogue.select("collection", "name", "context"))
    author = strip_ws("submitter")
    docs = (
        records.join(texts, KEY, "left")
        .join(cat, "collection", "left")
        .select(
            "collection",
            "id",
            "name",
            "context",
            F.col("submission_url").alias("url"),
            "format",
            author.alias("author"),
            normalise_author(author).alias("author_normalised"),
            F.coalesce("text", F.lit("")).alias("text"),
            F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks"),
            "attachment_urls",
            "page_start",
            "page_end",
        )
    )
    drops = strip_boilerplate(
        filter_pages(blocks.where(F.col("text").isNotNull()).distinct(), records), catalogue
    ).where(F.col("dropped"))
    return {"documents": docs, "quarantine": quarantine, "drops": drops}


DOCUMENT_COLUMNS = [
    "collection", "id", "name", "context", "url", "format", "author", "author_normalised", "text", "n_blocks",
]


def pending_fetches(manifest: DataFrame, blocks: DataFrame) -> DataFrame:
    """Submissions with a URL, not skipped, and with no decoded blocks yet."""
    have = blocks.select(F.col("collection"), F.col("submission_id").alias("id")).distinct()
    return (
        manifest.where((F.col("submission_url") != "") & (F.col("format") != "skip"))
        .select("collection", "id", "submission_url", "format")
        .distinct()
        .join(have, KEY, "left_anti")
    )


def replace_fields(manifest: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the URL and format of all records of a key that ``overrides`` has values for.

    ``overrides`` has at most one row per (collection, id); its nulls replace
    nothing.  All rows and columns of ``manifest`` return, repeats included.
    """
    new = overrides.select(*KEY, F.col("submission_url").alias("_url"), F.col("format").alias("_format"))
    return manifest.join(new, KEY, "left").withColumns(
        {"submission_url": F.coalesce("_url", "submission_url"), "format": F.coalesce("_format", "format")}
    ).select(*manifest.columns)


def apply_overrides(manifest: DataFrame, overrides: DataFrame) -> DataFrame:
    """Correct single manifest records from an override table.

    ``overrides`` has ``(collection, id, match_url, submission_url, format)``:
    a row applies to the records of its key whose URL equals ``match_url``
    (any record when NULL) and replaces only the columns it sets (non-NULL).
    Every manifest row is kept, repeats included.  The override table is
    small by nature and joined on the record key.
    """
    o = overrides.select(
        "collection",
        "id",
        F.col("match_url").alias("_match"),
        F.col("submission_url").alias("_url"),
        F.col("format").alias("_format"),
    )
    m = manifest.withColumn("_row", F.monotonically_increasing_id())
    cond = (
        (m["collection"] == o["collection"])
        & (m["id"] == o["id"])
        & (o["_match"].isNull() | (o["_match"] == m["submission_url"]))
    )
    joined = m.join(o, cond, "left")
    picked = joined.groupBy(m["_row"]).agg(
        F.first(m["collection"]).alias("collection"),
        F.first(m["id"]).alias("id"),
        F.first(m["submission_url"]).alias("_old_url"),
        F.first(m["format"]).alias("_old_format"),
        F.max("_url").alias("_url"),
        F.max("_format").alias("_format"),
    )
    return picked.select(
        "collection",
        "id",
        F.coalesce("_url", "_old_url").alias("submission_url"),
        F.coalesce("_format", "_old_format").alias("format"),
    )

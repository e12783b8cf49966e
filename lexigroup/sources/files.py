"""Stored submission files into ordered page blocks.

Files are listed and read with Spark's ``binaryFile`` source, keyed to the
manifest by a path pattern, and decoded in Arrow-batched Python tasks.  The
caller supplies decoders for formats that need a PDF or OCR engine; plain
text is decoded here: pages are separated by form feeds and blocks by blank
lines.  A file that cannot be decoded gives one row with ``error`` set, and
the job goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_SCHEMA = (
    "collection string, submission_id string, page int, block_no int, channel string, "
    "image_id string, text string, error string"
)

# Default layout: <root>/<collection>/<id>.<extension>
DEFAULT_KEY_PATTERN = r"/([^/]+)/([^/]+)\.([A-Za-z0-9]+)$"

Decoder = Callable[[bytes], list]


def decode_text(content: bytes) -> list:
    """Plain text: ``(page, block_no, channel, image_id, text)`` per non-blank block."""
    text = content.decode("utf-8")
    out = []
    for page, page_text in enumerate(text.split("\f")):
        blocks = [b.strip("\n") for b in page_text.split("\n\n")]
        for block_no, block in enumerate(b for b in blocks if b.strip()):
            out.append((page, block_no, "text", None, block))
    return out


DEFAULT_DECODERS: dict[str, Decoder] = {"txt": decode_text}


def scan_files(spark: SparkSession, root: str, key_pattern: str = DEFAULT_KEY_PATTERN, glob: str | None = None) -> DataFrame:
    """``(collection, submission_id, path, content)`` of every file under ``root``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    return files.select(
        F.regexp_extract("path", key_pattern, 1).alias("collection"),
        F.regexp_extract("path", key_pattern, 2).alias("submission_id"),
        "path",
        "content",
    )


def _decode(decoders: dict[str, Decoder]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for coll, sid, fmt, content in zip(b["collection"], b["submission_id"], b["format"], b["content"]):
                decoder = decoders.get(fmt)
                try:
                    if decoder is None:
                        raise ValueError(f"no decoder for format {fmt!r}")
                    for page, block_no, channel, image_id, text in decoder(bytes(content)):
                        rows.append((coll, sid, page, block_no, channel, image_id, text, None))
                except Exception as exc:
                    rows.append((coll, sid, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
            if not rows:
                continue
            yield pd.DataFrame(
                rows,
                columns=["collection", "submission_id", "page", "block_no", "channel", "image_id", "text", "error"],
            )

    return run


def extract_blocks(files: DataFrame, manifest: DataFrame, decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """Decode the files of listed, fetchable documents into page blocks.

    ``files`` has ``(collection, submission_id, content)``; the manifest
    gives each document's format.  Only the key, format and bytes cross to
    Python.
    """
    decoders = {**DEFAULT_DECODERS, **(decoders or {})}
    listed = manifest.where((F.col("submission_url") != "") & (F.col("format") != "skip")).select(
        "collection", F.col("id").alias("submission_id"), "format"
    ).distinct()
    joined = files.join(listed, ["collection", "submission_id"], "inner").select(
        "collection", "submission_id", "format", "content"
    )
    return joined.mapInPandas(_decode(decoders), BLOCK_SCHEMA)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Each plain-text file under ``path`` whole, as one row: ``(path, text)``."""
    return spark.read.option("recursiveFileLookup", True).text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")
    )

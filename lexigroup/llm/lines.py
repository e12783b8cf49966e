"""Removal of lines that recur in many documents.

Line counts live in levelled sorted runs, like a log-structured merge tree:
each batch of documents counts its lines, merge-anti-joins the runs to leave
out lines that are already known to be frequent, and adds its counts as a new
run.  When a level holds ``fanout`` runs, they are merged into one run of the
next level.  Only 128-bit line hashes and counts are stored and compared.
Runs kept under a path serve later batches, also in other sessions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigroup.llm.storage import ASCII_SPACE, ascii_lower, hash_pair, written
from lexigroup.session import shared_dir

LINE = ["h1", "h2"]
RUN = "h1 long, h2 long, n long, owner long"
COMMIT = "version int, min_documents int, levels array<array<string>>"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


class LineRuns:
    """Levelled sorted runs of (line hash, number of documents) in a folder.

    Each batch ends with a commit record that names the runs in use, so a run
    that is stopped leaves those of the batch before.  Existing runs under
    ``path`` are opened again; they must have been made for the same
    ``min_documents``, as lines that reached it are not counted any further.
    """

    def __init__(self, spark: SparkSession, min_documents: int, path: str | None = None, fanout: int = 2):
        self.spark = spark
        self.min_documents = min_documents
        self.fanout = fanout
        self.path = path or f"{shared_dir(spark)}/line-runs-{uuid.uuid4().hex}"
        self.version, self.levels = 0, [[]]
        if path:
            self._open()

    def _open(self) -> None:
        try:
            last = self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits").orderBy(F.desc("version")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        if last.min_documents != self.min_documents:
            raise ValueError(f"the runs under {self.path} count lines up to {last.min_documents} documents")
        self.version, self.levels = last.version, [list(level) for level in last.levels]

    def _commit(self) -> None:
        self.version += 1
        levels = F.array(*(F.array(*map(F.lit, level)).cast("array<string>") for level in self.levels))
        record = self.spark.range(1).select(F.lit(self.version).alias("version"), F.lit(self.min_documents).alias("min_documents"), levels.alias("levels"))
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _run(self, name: str) -> DataFrame:
        return self.spark.read.schema(RUN).parquet(f"{self.path}/{name}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (h1, h2, owner) per document and distinct line."""
        counts = lines.groupBy(*LINE).agg(F.count(F.lit(1)).alias("n"), F.min("owner").alias("owner"))
        for name in (name for level in self.levels for name in level):
            # Counts are written in the order that a merge join needs, so they are sorted only once.
            counts = counts.join(self._run(name).where(F.col("n") >= self.min_documents).hint("merge"), LINE, "left_anti")
        self.levels[0].append(self._sorted_run(counts))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._sorted_run(self._merge(self.levels[level]))
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(merged)
        self._commit()

    def frequent(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_documents`` documents, each with one of these."""
        merged = self._merge([name for level in self.levels for name in level])
        return merged.where(F.col("n") >= self.min_documents).select(*LINE, "owner")

    def _merge(self, names: list[str]) -> DataFrame:
        runs = [self._run(name) for name in names]
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.union, runs).groupBy(*LINE).agg(F.sum("n").alias("n"), F.min("owner").alias("owner"))

    def _sorted_run(self, counts: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        counts.sortWithinPartitions(*LINE).write.parquet(f"{self.path}/{name}")
        return name


def drop_frequent_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_one: bool = False,
    batches: int = 4,
    runs_path: str | None = None,
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    ``documents`` needs ``doc_id`` and ``text``; each row is a document, also
    when an id or a whole row is repeated.  Keys shorter than ``min_chars``
    code points are never removed.  With ``keep_one`` one of the documents
    keeps the line, so that no content is lost altogether.  A null text counts as one empty line and
    comes back as an empty text.  All columns return with the cleaned
    ``text``, and with ``n_lines`` and ``n_dropped``, which replace columns of
    the same name.  A corpus that is given whole is added in ``batches`` parts.
    With ``runs_path`` the counts of documents that were given before under this
    path count too, and those of ``documents`` are kept there for later ones;
    documents that return count again.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    rows = documents.select(row).select("row", *(c.alias(n) for c, n in zip(hash_pair(F.col("row.doc_id"), F.col("row.text")), ("k1", "k2"))))

    def hashed(line: Column) -> Column:
        h1, h2 = hash_pair(line)
        return F.when(F.char_length(line) >= min_chars, F.struct(h1.alias("h1"), h2.alias("h2")))

    lines = written(
        rows.select("k1", "k2", F.transform(F.transform(split_lines(F.col("row.text")), line_key), hashed).alias("lines")),
        "line-hashes",
    )
    runs = LineRuns(documents.sparkSession, min_documents, runs_path)
    for batch in range(batches):
        part = lines.where(F.pmod("k1", F.lit(batches)) == batch)
        runs.add(part.select(F.col("k1").alias("owner"), F.explode(F.array_distinct("lines")).alias("line")).where("line is not null").select("owner", "line.*"))
    spared = F.lit(keep_one) & (F.col("k1") == F.col("owner"))
    dropped = (
        lines.dropDuplicates(["k1", "k2"])
        .select("k1", "k2", F.posexplode("lines").alias("position", "line"))
        .where("line is not null")
        .select("k1", "k2", "position", "line.*")
        .join(runs.frequent(), LINE)
        .where(~spared)
        .groupBy("k1", "k2")
        .agg(F.sort_array(F.collect_list("position")).alias("dropped"))
    )
    found = rows.join(dropped.hint("shuffle_hash"), ["k1", "k2"], "left").select(
        "row", "dropped", split_lines(F.col("row.text")).alias("lines")
    )
    # The kept lines are the stretches between the dropped positions.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("dropped")),
            lambda i: F.slice("lines", F.get("edges", i) + 2, F.get("edges", i + 1) - F.get("edges", i) - 1),
        )
    )
    text = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    n_dropped = F.when(F.col("dropped").isNull(), F.lit(0)).otherwise(F.size("dropped"))
    new = {"text": text, "n_lines": F.size("lines").cast("long"), "n_dropped": n_dropped.cast("long")}
    old = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c not in new]
    return found.withColumn("edges", edges).select(*old, *(c.alias(n) for n, c in new.items()))

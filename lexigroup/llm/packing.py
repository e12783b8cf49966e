"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into full windows and one rest.  The rests are packed by
their length histogram alone: non-negative least squares finds how often each
shallow combination of lengths that fills a window should be used, the counts
are rounded down, and what remains is packed greedily.  The plan is as small
as the histogram, so it is made on the driver at any corpus size; where each
piece goes then follows from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigroup.llm.storage import written
from lexigroup.session import broadcast_if_small

#: Punctuation that the tokenizers always split from a letter beside it.
PUNCTUATION = b".,;:!?*%$#&"
#: Entries that a task's table of words holds.
WORDS_HELD = 1_000_000
#: Bytes of text tokenised at once; a longer text is a stretch of its own.
STRETCH = 1 << 22

PIECES = "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, task long, nth long"


def words_apart(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 ``text`` with one space for each white space and between letters and punctuation.

    ``bounds`` delimits the texts, in the result those of the new text.  Only
    letters of ASCII and Latin-1 are told apart from other signs; around
    others nothing changes, which costs a longer table of words.
    """
    kind = np.zeros(256, np.uint8)
    kind[65:91] = kind[97:123] = 1
    kind[list(PUNCTUATION)] = 2
    plain = kind[text]
    after = plain.copy()
    after[1:][(text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7)] = 1
    gaps = np.flatnonzero(((after[:-1] == 1) & (plain[1:] == 2)) | ((plain[:-1] == 2) & (plain[1:] == 1))) + 1
    spaced = np.insert(text, gaps, 32)
    spaced[(spaced == 9) | (spaced == 10) | (spaced == 13)] = 32
    return spaced, bounds + np.searchsorted(gaps, bounds, "left")


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space between words.

    The words of a stretch of texts are numbered by Arrow; only distinct words
    reach the tokenizer, and the ids of all others are copied from there.
    """

    def __init__(self, path: str):
        # Each task has one core; the library's own threads would only compete for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}

    def known(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``words``."""
        table = self.words
        new = [w for w in words if w not in table]
        if len(table) + len(new) > WORDS_HELD:
            table.clear()
            table[""] = b""
            new = [w for w in words if w]
        # Letters from a to z are one word for the model, without the steps that come before it.
        plain = [w for w in new if w.isascii() and w.isalpha()]
        for word in plain:
            table[word] = array("I", [t.id for t in self.tokenizer.model.tokenize(word.lower())]).tobytes()
        other = [w for w in new if w not in table]
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            table[word] = array("I", found.ids).tobytes()
        return [table[w] for w in words]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + STRETCH, "right")) - 1)
            letters = data[offsets[low] : offsets[high]]
            letters, bounds = words_apart(letters, offsets[low : high + 1] - offsets[low])
            spaced = pa.Array.from_buffers(pa.large_string(), high - low, [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
            split = pc.split_pattern(spaced, " ")
            coded = split.flatten().dictionary_encode()
            found = self.known(coded.dictionary.to_pylist())
            ids = np.frombuffer(b"".join(found), "<u4")
            sizes = np.array([len(f) // 4 for f in found], np.int64)
            which = coded.indices.to_numpy()
            counts, first = sizes[which], (np.cumsum(sizes) - sizes)[which]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids = ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], counts)]
            cuts = ends[split.offsets.to_numpy()]
            for start, end in zip(cuts[:-1], cuts[1:]):
                yield ids[start:end].tobytes()
            low = high


def cut_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Tokenise every text, append ``end_id`` and cut it into pieces of at most ``size`` ids.

    ``nth`` counts the pieces of one length within a task, which makes
    (task, length, nth) a name for a piece.  A null text is empty and gives
    one piece with the end id alone.  The result is a written table; ``ids``
    is null unless ``keep_ids`` is set.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        names = [field.split()[0] for field in PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[start * 4 : (start + size) * 4]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, piece if keep_ids else None, zlib.crc32(piece), total, task, int(seen[length])))
                    seen[length] += 1
            columns = zip(*rows) if rows else [()] * len(names)
            types = [pa.binary() if n == "ids" else pa.int64() for n in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return written(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES), "pieces")


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 1000) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    scale = 1e-9 * (np.abs(b).max(initial=0) + 1)
    for _ in range(steps):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gradient.argmax())
        if gradient[best] <= scale:
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[columns] = solved
                break
            low = solved <= 0
            now = x[columns]
            step = (now[low] / np.maximum(now[low] - solved[low], 1e-300)).min()
            x[columns] = now + step * (solved - now)
            drop = columns[low & (x[columns] <= scale)]
            active[drop if drop.size else columns[low][:1]] = False
            x[~active] = 0
    return x


def filling_combinations(bins: int, depth: int = 3) -> list[tuple[int, ...]]:
    """All ascending combinations of at most ``depth`` bins that add up to ``bins``."""
    found: list[tuple[int, ...]] = []

    def extend(head: tuple[int, ...], rest: int) -> None:
        low = head[-1] if head else 1
        if rest >= low:
            found.append((*head, rest))
        if len(head) + 1 < depth:
            for part in range(low, rest // 2 + 1):
                extend((*head, part), rest - part)

    extend((), bins)
    return [c for c in found if len(c) > 1]


def plan_packing(histogram: np.ndarray, bins: int = 128) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths and how many sequences use each.

    ``histogram[n]`` counts the pieces of length ``n``; its last index is the
    sequence length.  Every piece is in exactly one combination and no
    combination is longer than a sequence.
    """
    left, size = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    width = -(-size // bins)
    bin_of = -(-np.arange(size + 1) // width)
    counts = np.bincount(bin_of, left, bins + 1)[1:]

    def take(lengths: tuple[int, ...]) -> int:
        """Use a combination as often as its lengths are left."""
        uses = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        if uses:
            plan.append((lengths, uses))
            for n in lengths:
                left[n] -= uses
        return uses

    if counts.sum() > 2 * bins:
        combinations = filling_combinations(size // width)
        a = np.zeros((bins, len(combinations)))
        for k, c in enumerate(combinations):
            np.add.at(a[:, k], np.array(c) - 1, 1)
        for k in np.flatnonzero(repeats := np.floor(nonnegative_least_squares(a, counts))):
            wanted = int(repeats[k])
            while wanted > 0:
                lengths, spare = [], left.copy()
                for b in combinations[k]:
                    inside = np.flatnonzero(spare[(b - 1) * width + 1 : b * width + 1])
                    if not inside.size:
                        break
                    lengths.append(int((b - 1) * width + 1 + inside[-1]))
                    spare[lengths[-1]] -= 1
                if len(lengths) < len(combinations[k]):
                    break
                uses = min(wanted, min(int(left[n]) // lengths.count(n) for n in set(lengths)))
                plan.append((tuple(lengths), uses))
                for n in lengths:
                    left[n] -= uses
                wanted -= uses
    while left.any():
        room, lengths, spare = size, [], left.copy()
        while (fitting := np.flatnonzero(spare[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            spare[lengths[-1]] -= 1
            room -= lengths[-1]
        take(tuple(lengths))
    return plan


def slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, sequences before, pieces per sequence, offset of the first)."""
    used: dict[int, int] = {}
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    before = 0
    for lengths, uses in plan:
        offset = 0
        for n in sorted(set(lengths), reverse=True):
            each = lengths.count(n)
            found.setdefault(n, []).append((used.get(n, 0), before, each, offset))
            used[n] = used.get(n, 0) + each * uses
            offset += n * each
        before += uses
    return {n: np.array(rows, np.int64) for n, rows in found.items()}


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Place every document's token ids in sequences of at most ``size``.

    ``documents`` needs an integer ``doc_id`` and ``text``; other columns are
    not returned.  Returns one row per piece: doc_id, start, length, ids,
    ids_crc32, doc_tokens, sequence_id and offset.  Every id is in exactly one
    piece and the pieces of a sequence follow each other without a gap.
    Repeated rows are packed as often as they occur.
    """
    pieces = cut_documents(documents, tokenizer_path, size, end_id, keep_ids)
    by_task = written(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = np.zeros(size + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    places = documents.sparkSession.sparkContext.broadcast(slots(plan_packing(histogram)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for n in np.unique(length):
                mine = length == n
                table = places.value[int(n)]
                row = table[np.searchsorted(table[:, 0], rank[mine], "right") - 1]
                nth = rank[mine] - row[:, 0]
                sequence[mine] = row[:, 1] + nth // row[:, 2]
                offset[mine] = row[:, 3] + nth % row[:, 2] * n
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    ranked = pieces.join(broadcast_if_small(documents.sparkSession, first), ["task", "length"]).select(*names, (F.col("first") + F.col("nth")).alias("rank"))
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)

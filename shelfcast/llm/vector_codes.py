"""Compression of vectors into short codes, one byte for each part of a vector.

Every part position has a codebook; a part is stored as the number of its nearest entry. Space is cut into a grid of
cells. For the cell of a part, the entries that can be nearest to some point of the cell are worked out once and
remembered: those whose smallest distance to the cell does not exceed another entry's largest. Only these are compared
exactly with the parts that fall into the cell, so the codes are those of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.joins import checked_join
from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are kept as whole steps of 1/256. Larger ones than this many steps count as this, so that errors fit a long.
STEPS, LARGEST = 256, 1 << 27
#: Cells that a task remembers for a part position; the memory is emptied when it is full.
_CELLS = 1 << 14
_AT_ONCE = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Components in whole steps, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int64)


class CellSearch:
    """Nearest entries of one codebook (entries x width), ties to the lower number, with a memory of grid cells."""

    def __init__(self, book: np.ndarray):
        self.book = book
        #: A cell is about an eighth of the codebook's extent wide.
        self._shift = max(0, int(np.ptp(book, axis=0).max()).bit_length() - 3) if book.size else 0
        self._forget()

    def _forget(self) -> None:
        self._row: dict[int, int] = {}
        self._cells = np.zeros((0, self.book.shape[1]), np.int64)
        self._entries = np.zeros((0, len(self.book)), np.int16)
        self._many = np.zeros(0, np.int64)

    def _candidates(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each cell the entries that can be nearest in it, in order, then the first again; and how many they are."""
        low = (cells << self._shift)[:, None]
        high = low + (1 << self._shift) - 1
        below, above = low - self.book, self.book - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(-1)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(-1)
        possible = least <= most.min(axis=1, keepdims=True)
        order, many = np.argsort(~possible, axis=1, kind="stable"), possible.sum(axis=1)
        return np.where(np.arange(len(self.book)) < many[:, None], order, order[:, :1]).astype(np.int16), many

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances of parts (n x width)."""
        number, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), _AT_ONCE):
            here = slice(at, at + _AT_ONCE)
            number[here], distance[here] = self._nearest(parts[here])
        return number, distance

    def _nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = x >> self._shift
        key = np.zeros(len(x), np.uint64)
        for column in cells.T:
            key = (key ^ column.astype(np.uint64)) * _MIX
            key ^= key >> np.uint64(29)
        keys, first, which = np.unique(key, return_index=True, return_inverse=True)
        if len(self._row) + len(keys) > _CELLS:
            self._forget()
        new = [k for k, h in enumerate(keys.tolist()) if h not in self._row]
        if new:
            entries, many = self._candidates(cells[first[new]])
            self._row.update(zip(keys[new].tolist(), range(len(self._cells), len(self._cells) + len(new))))
            self._cells = np.concatenate([self._cells, cells[first[new]]])
            self._entries, self._many = np.concatenate([self._entries, entries]), np.concatenate([self._many, many])
        row = np.array([self._row[h] for h in keys.tolist()])[which]
        entries = self._entries[row, :self._many[row].max()]
        # Where two cells share a key, the second is searched in full.
        stranger = (self._cells[row] != cells).any(axis=1)
        number, distance = self._compare(x, entries)
        if stranger.any():
            number[stranger], distance[stranger] = self._compare(x[stranger], np.tile(np.arange(len(self.book)), (stranger.sum(), 1)))
        return number, distance

    def _compare(self, x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = sum((self.book[:, k][entries] - x[:, k, None]) ** 2 for k in range(x.shape[1]))
        best = distances.argmin(axis=1)
        rows = np.arange(len(x))
        return entries[rows, best].astype(np.int64), distances[rows, best]


@dataclass
class Codebooks:
    """``books`` has the entries of each part position: parts x entries x width, in whole steps."""

    books: np.ndarray

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()

    def searches(self) -> list[CellSearch]:
        return [CellSearch(book) for book in self.books]

    def parts_of(self, column: pa.Array) -> np.ndarray:
        """Vectors of a column as n x parts x width."""
        parts, _, width = self.books.shape
        if pc.any(pc.not_equal(pc.list_value_length(column), parts * width)).as_py():
            raise ValueError(f"vectors must all have {parts * width} components")
        return whole_steps(column.flatten().to_numpy(zero_copy_only=False)).reshape(-1, parts, width)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is neither null nor holds a null or non-finite component."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", bad))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of up to 256 entries from ``vectors`` (vec_id, embedding), whole ones of one length.

    They start as the parts of the vectors of smallest vec_id. Each round gives every part to its nearest entry and
    moves the entries to the means of their parts, rounded down; entries without parts stay. With fewer vectors than
    entries there are fewer entries.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    start = whole_steps(np.array([r.embedding for r in first], float))
    if len(start) and (start.shape[1] == 0 or start.shape[1] % parts):
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    books = Codebooks(start.reshape(len(start), parts, -1 if len(start) else 0).transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        books = _moved(vectors, books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    parts, entries, width = books.books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, total, count = books.searches(), np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x = books.parts_of(batch.column("embedding"))
            for part, search in enumerate(searches):
                number, _ = search.nearest(x[:, part])
                np.add.at(total[part], number, x[:, part])
                count[part] += np.bincount(number, minlength=entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), *[pa.array(total[part, entry, k]) for k in range(width)]],
            names=["part", "entry", "count", *[f"total_{k}" for k in range(width)]])

    names = ["count", *[f"total_{k}" for k in range(width)]]
    sums = vectors.select("embedding").mapInArrow(add_up, "part bigint, entry bigint, " + ", ".join(f"{c} bigint" for c in names))
    moved = books.books.copy()
    # At most parts x entries rows.
    for r in sums.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect():
        moved[r.part, r.entry] = [r[f"total_{k}"] // r["count"] for k in range(width)]
    return Codebooks(moved)


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``code``, a byte for each part, and ``error``, the squared distance to what the code stands for, in steps.

    ``vectors`` holds whole vectors. Columns of these names that are already there are replaced.
    """
    vectors = vectors.drop("code", "error")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = books.searches()
        for batch in batches:
            x = books.parts_of(batch.column("embedding"))
            found = [search.nearest(x[:, part]) for part, search in enumerate(searches)]
            codes = np.stack([n for n, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(d for _, d in found), pa.int64())],
                names=[*batch.schema.names, "code", "error"])

    return vectors.mapInArrow(encode, T.StructType([*vectors.schema, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all whole vectors of the embeddings table, their errors alone and by label, and the codebooks' digest."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    books = fit_codebooks(vectors)
    coded = materialize(encode_vectors(vectors, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return checked_join(coded, of_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))

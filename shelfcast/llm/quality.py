"""Quality classifier by compression: good text compresses better with a dictionary of good text.

Two zstandard dictionaries are filled from labelled documents, one from good and one from bad ones. A text is
compressed with each; the difference of the two sizes, as a share of its length, is turned into a
probability by a logistic curve fitted on labelled documents that neither dictionary holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.tables import read_table

#: Labelled documents of each class that a fit reads; one in four fits the curve, the others fill the dictionary.
SAMPLE_A_CLASS = 2_000
DICTIONARY_BYTES = 1 << 20
#: Texts are compressed in blocks of this size, so that the dictionary counts as much at the end as at the start.
BLOCK_BYTES = 512
_LEVEL = 6


@dataclass
class CompressionModel:
    """Contents of both dictionaries and the curve: score = 1 / (1 + exp(-(slope * difference + offset)))."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=_LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False))
        return made


def size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """(size with the bad dictionary - size with the good one) / bytes of the text; 0 for an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    good, bad = (sum(len(c.compress(data[at:at + BLOCK_BYTES])) for at in range(0, len(data), BLOCK_BYTES))
                 for c in compressors)
    return (bad - good) / len(data) if data else 0.0


def _fill(texts: list[str], size: int) -> bytes:
    """A piece of every text, up to the size of a dictionary; pieces start at different places."""
    share = max(200, size // max(1, len(texts)))
    pieces = []
    for k, t in enumerate(texts):
        data = t.encode("utf-8", "surrogatepass")
        at = (k * 7919) % max(1, len(data) - share)
        pieces.append(data[at:at + share])
    return b"\n".join(pieces)[:size]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps, with a slight pull to zero."""
    scale = x.std() or 1.0
    a, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), a.T @ (y - p) - 1e-2 * w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_A_CLASS) -> CompressionModel:
    """Fit on labelled documents: ``labels`` (doc_id, quality 0 or 1) beside ``docs`` (doc_id, text).

    A fit reads at most ``sample`` documents of each class, drawn by a hash of ``doc_id``; the curve is then moved
    to the shares in which the classes occur among all labels. Rows with a null label,
    id or text teach nothing. Without any document of a class, every score is the share of good ones, or 0.5.
    """
    drawn = [labels.where(F.col("quality") == q).select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    count = dict(labels.groupBy(F.col("quality").cast("int")).count().where("quality is not null").collect())
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
            .where("text is not null").select("doc_id", "text", "quality").collect())
    rows = sorted(rows, key=lambda r: (r.quality, r.doc_id))
    texts = [[r.text for r in rows if r.quality == q] for q in (0, 1)]
    held = [t[::4] for t in texts]
    model = CompressionModel(*(_fill([t for k, t in enumerate(texts[q]) if k % 4], DICTIONARY_BYTES) for q in (1, 0)))
    if not all(len(t) > 1 for t in texts):
        good = count.get(1, 0) / max(1, sum(count.values())) if count else 0.5
        model.slope, model.offset = 0.0, float(np.log((good + 0.01) / (1.01 - good)))
        return model
    compressors = model.compressors()
    x = [np.array([size_difference(t, compressors) for t in held[q]]) for q in (0, 1)]
    model.slope, model.offset = _logistic(np.concatenate(x), np.repeat([0.0, 1.0], [len(v) for v in x]))
    model.offset += float(np.log(count[1] / count[0] * len(x[0]) / len(x[1])))
    return model


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, to all columns of ``docs``.

    Whole texts count. An empty or null text gets the score of no difference. A ``score`` column that is already
    there is replaced.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            x = np.array([size_difference(t.as_py(), compressors) for t in batch.column("text")], float)
            p = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def is_held_out(doc_id: Column) -> Column:
    """The third of documents that a fit never sees."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model fitted on labelled documents outside the held-out third."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

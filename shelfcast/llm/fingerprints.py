"""Document fingerprints from the terms that are neither common nor rare.

A lexicon keeps the terms whose inverse document frequency lies within a band. A document's distinct terms of
the lexicon are sorted and hashed several times, each time within another random part of the lexicon. Two
documents that differ in some terms still agree on the parts that hold none of these.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

#: The band, as the share of documents that hold a term. A lexicon has at most
#: (distinct terms of an average document) / BAND[0] terms, however large the corpus.
BAND = (0.0005, 0.2)
PARTS = 24
#: With fewer terms of the lexicon than this, all terms of a document count.
LEAST_TERMS = 4
_DIGITS = 4
_NO_TERMS = "0" * _DIGITS
_FACTORS = np.array([xxhash.xxh64_intdigest(str(k)) | 1 for k in range(PARTS)], np.uint64)
_COUNTED_AT_ONCE = 500_000


def _terms(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def fit_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> set[int]:
    """Hashes of the terms of ``text`` whose share of all documents lies within the band.

    Terms are lower-cased and end at white space.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        send = lambda: pa.record_batch([pa.array((xxhash.xxh64_intdigest(t) - (1 << 63) for t in counts), pa.int64()),
                                        pa.array(counts.values(), pa.int32())], names=["term", "n"])
        for batch in batches:
            for text in batch.column("text"):
                counts.update(_terms(text.as_py()))
                if len(counts) > _COUNTED_AT_ONCE:
                    yield send()
                    counts.clear()
        yield send()

    total = docs.count()
    terms = docs.select("text").mapInArrow(count, "term long, n int").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term + (1 << 63) for r in terms.where(F.col("n").between(band[0] * total, band[1] * total)).select("term").toLocalIterator()}


def fingerprint(text: str | None, lexicon: set[int]) -> str:
    """Hashes of the sorted terms within random parts of the lexicon, at two neighbouring sizes of these parts.

    The sizes follow the number of terms, so that a part holds a few terms of a short text as of a long one. The first
    two digits tell the size. A part without terms is written as zeros. Null and empty texts have no hashes.
    """
    words = {xxhash.xxh64_intdigest(t) for t in _terms(text)}
    if not words:
        return ""
    terms = words & lexicon
    hashes = np.array(sorted(terms if len(terms) >= LEAST_TERMS else words), np.uint64)
    drawn = hashes[:, None] * _FACTORS
    size = len(hashes).bit_length() - 1
    found = [f"{size:02d}"]
    for s in (size, size + 1):
        held = drawn < np.uint64((1 << 64) - 1 >> s)
        found += [xxhash.xxh32_hexdigest(hashes[h].tobytes())[:_DIGITS] if h.any() else _NO_TERMS for h in held.T]
    return "".join(found)


def likeness(a: str, b: str) -> float:
    """The share of parts with equal hashes, of those that hold terms of either text; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    if not a or not b or abs(int(a[:2]) - int(b[:2])) > 1:
        return 0.0
    parts = [{int(f[:2]) + k: f[2 + _DIGITS * PARTS * k:2 + _DIGITS * PARTS * (k + 1)] for k in (0, 1)} for f in (a, b)]
    pairs = [(parts[0][s][i:i + _DIGITS], parts[1][s][i:i + _DIGITS]) for s in parts[0].keys() & parts[1].keys() for i in range(0, _DIGITS * PARTS, _DIGITS)]
    filled = [(x, y) for x, y in pairs if x != _NO_TERMS or y != _NO_TERMS]
    return sum(x == y for x, y in filled) / len(filled) if filled else 0.0


def edit(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of the following text."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_KINDS = {c.split()[0]: {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]] for c in _RESULT.split(", ")}


def fingerprint_neighbours(docs: DataFrame, lexicon: set[int]) -> DataFrame:
    """Fingerprint every document (doc_id, text), its edited text and how near the next document is.

    The next document is that of the next ``doc_id``, and the first one after the last; the edited text ends in that
    document's start. Null text is empty, a null ``doc_id`` comes first, and rows with equal ids follow each other by
    text. Ids are cut into ranges; each range is one run of documents, and its first document also closes the range before.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ranges = docs.select(key.alias("key")).repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
    starts = np.array(sorted(r[0] for r in ranges.groupBy(F.spark_partition_id()).agg(F.min("key")).select("min(key)").collect()), np.int64)
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<int>")
    def runs(keys: pd.Series) -> pd.Series:
        """The document's own range, and for the first document of a range the one before."""
        own = np.searchsorted(starts, keys.to_numpy(), side="right") - 1
        return pd.Series([[k, -1 - (k - 1) % len(starts)] if starts[k] == x else [k] for k, x in zip(own.tolist(), keys)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for run, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("run", "guest", "doc_id", "text"))):
                text = text or ""
                own = fingerprint(text, shared.value)
                if before and before[0] == run:
                    _, last_id, last_text, last_own = before
                    edited = edit(last_text, text)
                    changed = fingerprint(edited, shared.value)
                    rows.append((last_id, len(last_text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), last_own,
                                 changed, likeness(last_own, changed), likeness(last_own, own)))
                before = None if guest else (run, doc_id, text, own)
            columns = zip(*rows) if rows else [[]] * len(_KINDS)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _KINDS.values())], names=list(_KINDS))

    placed = docs.select(F.col("doc_id").cast("long"), "text", F.explode(runs(key)).alias("run"))
    placed = placed.select("doc_id", "text", F.when(F.col("run") < 0, -1 - F.col("run")).otherwise(F.col("run")).alias("run"),
                           (F.col("run") < 0).alias("guest"))
    in_order = placed.repartitionByRange("run").sortWithinPartitions("run", "guest", "doc_id", "text")
    return in_order.mapInArrow(compare, _RESULT)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with terms weighed over the whole table."""
    docs = read_table(spark, tables_dir, "documents")
    return fingerprint_neighbours(docs, fit_lexicon(docs))

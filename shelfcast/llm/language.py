"""Language identification by prediction by partial matching over bytes.

For every language, a tree of byte contexts of up to three bytes holds how often each byte followed. A byte
that never followed a context costs an escape and is looked up in the next shorter context, and last among all
bytes. With the statistics frozen, the code length of a text under each language is exact: a sum over its
bytes of costs that depend only on the deepest known context. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.tables import read_table

ORDER = 3
#: Documents of each language that a fit reads, about; drawn by a hash of doc_id.
SAMPLE_A_LANGUAGE = 400
#: A context of full depth is kept when it occurred this often; rarer ones are served by shorter contexts.
LEAST_CONTEXT = 8
#: Bits a byte beyond what text of a language usually takes, from which on a text is no text of any language.
FOREIGN_BITS = 6.0
UNKNOWN = "und"
_PAD = b"\n" * ORDER
_PIECE = 1 << 20


@dataclass
class LanguageModel:
    """Frozen statistics. ``classes`` numbers the bytes common in training, 0 standing for all others; ``node`` gives
    the deepest known context of three classes; ``cost`` the bits of each next class in each language there."""

    languages: list[str]
    classes: np.ndarray
    node: np.ndarray
    cost: np.ndarray
    usual_bits: np.ndarray

    def code_lengths(self, text: str) -> tuple[np.ndarray, int]:
        """Bits of the whole text under each language, and its bytes."""
        data = text.lower().encode("utf-8", "surrogatepass")
        total, n = np.zeros(len(self.languages)), int(self.classes.max()) + 1
        for at in range(0, len(data), _PIECE):
            before = (_PAD + data[max(0, at - ORDER):at])[-ORDER:]
            c = self.classes[np.frombuffer(before + data[at:at + _PIECE], np.uint8)]
            context = self.node[(c[:-3] * n + c[1:-2]) * n + c[2:-1]]
            total += self.cost[context * n + c[3:]].sum(axis=0, dtype=np.float64)
        return total, len(data)


def _byte_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (three bytes, next byte) by language, as one number per gram."""
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_language.setdefault(lang, []).append(_PAD + text.lower().encode("utf-8", "surrogatepass"))
        for lang, texts in by_language.items():
            b = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
            gram, count = np.unique((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:], return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(gram)), pa.array(gram), pa.array(count)], names=["lang", "gram", "count"])


def fit_languages(docs: DataFrame, sample: int = SAMPLE_A_LANGUAGE) -> LanguageModel:
    """Fit on documents (doc_id, text, lang); rows with null text or lang teach nothing.

    Each language is learned from about ``sample`` whole documents, drawn evenly by a hash of ``doc_id``, so the
    statistics that reach the driver are bounded by the number of languages and not by the table.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = dict(docs.where("lang is not null").groupBy("lang").count().collect())
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / sizes[k]))]) if sizes else F.create_map()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    drawn = known.where(draw < F.try_element_at(share, F.col("lang"))) if sizes else known.limit(0)
    rows = (drawn.select("lang", "text").mapInArrow(_byte_grams, "lang string, gram long, count long")
            .groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas())
    return _freeze(languages, [rows[rows.lang == k] for k in languages])


def _freeze(languages: list[str], counts: list) -> LanguageModel:
    """Costs of every next byte in every kept context, the shorter contexts folded into the deeper ones."""
    grams = [c["gram"].to_numpy(np.int64) for c in counts]
    weight = [c["count"].to_numpy(np.float64) for c in counts]
    by_byte = np.zeros(256)
    for g, w in zip(grams, weight):
        np.add.at(by_byte, g & 255, w)
    by_byte[_PAD[0]] += LEAST_CONTEXT
    seen = np.flatnonzero(by_byte >= LEAST_CONTEXT)
    classes = np.zeros(256, np.int64)
    classes[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    keys = [[(classes[g >> 24], classes[g >> 16 & 255], classes[g >> 8 & 255]), classes[g & 255]] for g in grams]
    full = [(a * n + b) * n + c for (a, b, c), _ in keys]

    often = np.zeros(n ** 3)
    for f, w in zip(full, weight):
        np.add.at(often, f, w)
    deep = np.flatnonzero(often >= LEAST_CONTEXT)

    def deeper(shorter: np.ndarray, context: np.ndarray, symbol: np.ndarray, w: np.ndarray, contexts: int) -> np.ndarray:
        """Costs in longer contexts from those in their one-shorter ends (``shorter`` already has a row for each)."""
        table = np.zeros((contexts, n))
        np.add.at(table, (context, symbol), w)
        total, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            hit, escape = -np.log2(table / (total + kinds)), -np.log2(kinds / (total + kinds))
        return np.where(total == 0, shorter, np.where(table > 0, hit, escape + shorter))

    costs = []
    for ((_, b, c), symbol), f, w in zip(keys, full, weight):
        any_byte = np.full((1, n), 8.0)
        one = deeper(any_byte, np.zeros(len(f), np.int64), symbol, w, 1)
        two = deeper(np.repeat(one, n, axis=0), c, symbol, w, n)
        three = deeper(np.tile(two, (n, 1)), b * n + c, symbol, w, n * n)
        kept = np.searchsorted(deep, f)
        there = (kept < len(deep)) & (deep[np.minimum(kept, len(deep) - 1)] == f) if len(deep) else np.zeros(len(f), bool)
        four = deeper(three[deep % (n * n)], kept[there], symbol[there], w[there], len(deep))
        costs.append(np.concatenate([three, four]))
    node = np.tile(np.arange(n * n, dtype=np.int32), n)
    node[deep] = n * n + np.arange(len(deep), dtype=np.int32)
    cost = np.stack(costs, axis=-1).reshape(-1, len(languages)).astype(np.float32) if languages else np.zeros((n ** 3, 0), np.float32)
    usual = [(cost[node[f].astype(np.int64) * n + s, k] * w).sum() / max(1.0, w.sum())
             for k, ((_, s), f, w) in enumerate(zip(keys, full, weight))]
    return LanguageModel(languages, classes, node, cost, np.array(usual))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and excess_bits to all columns of ``docs``.

    ``score`` is the probability of the chosen language among the learned ones, each byte counting a tenth of its
    bits, since neighbouring bytes are no independent evidence. ``excess_bits`` is how many bits a byte the text takes beyond
    training text of that language. A text that is null or has no letter gets ``und``, score 0 and null bits, and so does every
    text when no language was learned. Columns of these names that are already there are replaced.
    """
    names = ("lang_pred", "score", "excess_bits")
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py()
                if not text or not m.languages or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, None))
                    continue
                bits, n = m.code_lengths(text)
                k = int(bits.argmin())
                score = 1 / np.exp2(np.maximum((bits[k] - bits) / 10, -1000)).sum()
                found.append((m.languages[k], float(score), float(bits[k] / n - m.usual_bits[k])))
            columns = zip(*found) if found else [[]] * 3
            added = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *names])

    added = [T.StructField(c, t()) for c, t in zip(names, (T.StringType, T.DoubleType, T.DoubleType))]
    return docs.mapInArrow(identify, T.StructType([*docs.schema, *added]))


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents that a fit never sees."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with statistics from outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "excess_bits")

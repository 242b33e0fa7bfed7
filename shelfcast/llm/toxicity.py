"""Toxicity by the nearest labelled examples.

A text is compared with labelled examples by the cosine of TF-IDF vectors over telling words, those that occur in toxic
and in other examples at clearly different rates. The examples lie in an inverted index in blocks; for each word a
block keeps the largest weight that the word has there. The sums of these bound the cosine of every example of a block,
so the search ends, exactly, at the first block that cannot hold a nearer example. The nearest ones vote, nearer ones
with more weight, and are returned as evidence. What a vote is worth is measured on the examples, each judged by the
others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

#: Labelled documents that a fit reads, drawn by a hash of doc_id; they bound the index.
EXAMPLES = 8_000
#: A word is telling from this chi-squared statistic of its occurrence in toxic and other examples, and this many examples.
TELLING, LEAST_EXAMPLES = 30.0, 3
#: The most telling words that a fit keeps.
TELLING_WORDS = 20_000
NEAREST = 16
#: Added to the distance 1 - cosine, so that an equal example outweighs others, but not all of them.
_NEAR = 0.05
_EXAMPLES_A_BLOCK = 64
_VOTE_STEPS = 10
_WORD = re.compile(r"[^\W\d_]+")
_NEIGHBOURS = "array<struct<doc_id: bigint, toxic: int, similarity: double>>"


def telling_counts(text: str | None, known: dict[str, int]) -> Counter:
    """How often each known word, given by its number, occurs in a text, whatever its case."""
    return Counter(known[w] for w in (m.group() for m in _WORD.finditer((text or "").lower())) if w in known)


@dataclass
class ExampleIndex:
    """Unit vectors of examples as posting lists per word, cut into blocks of neighbouring examples.

    ``postings`` are (word number, example number, weight); examples are numbered from 0.
    """

    doc_ids: np.ndarray
    toxic: np.ndarray
    postings: tuple[np.ndarray, np.ndarray, np.ndarray]
    words: int

    def __post_init__(self) -> None:
        word, example, weight = self.postings
        order = np.lexsort((example, word))
        word, self._example, self._weight = word[order], example[order], weight[order]
        block = self._example // _EXAMPLES_A_BLOCK
        new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (block[1:] != block[:-1])]) if len(word) else np.zeros(0, np.int64)
        self._start = np.r_[new, len(word)]
        self._block = block[new]
        self._most = np.maximum.reduceat(self._weight, new) if len(new) else np.zeros(0)
        self._lists = np.searchsorted(word[new], np.arange(self.words + 1))

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int = NEAREST, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine above 0 and these cosines; among equals the first numbers.

        ``weights`` is a unit vector. The blocks are read by falling bound until no bound reaches the k-th cosine.
        """
        lists = [np.arange(self._lists[w], self._lists[w + 1]) for w in words]
        runs = np.concatenate(lists) if lists else np.zeros(0, np.int64)
        factor = np.repeat(weights, [len(x) for x in lists])
        blocks, place = np.unique(self._block[runs], return_inverse=True)
        bounds = np.bincount(place, factor * self._most[runs], minlength=len(blocks))
        order = np.argsort(-bounds, kind="stable")
        best, cosines, at, many = np.zeros(0, np.int64), np.zeros(0), 0, 2
        while at < len(order) and (len(best) < k or bounds[order[at]] >= cosines[-1] - 1e-9):
            rank = np.full(len(blocks), -1)
            chosen = order[at:at + many]
            rank[chosen] = np.arange(len(chosen))
            inside = rank[place] >= 0
            read, length = runs[inside], self._start[runs[inside] + 1] - self._start[runs[inside]]
            at_posting = np.repeat(self._start[read] - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
            example = self._example[at_posting]
            slot = np.repeat(rank[place[inside]], length) * _EXAMPLES_A_BLOCK + example % _EXAMPLES_A_BLOCK
            cosine = np.bincount(slot, np.repeat(factor[inside], length) * self._weight[at_posting],
                                 minlength=len(chosen) * _EXAMPLES_A_BLOCK)
            found = np.flatnonzero(cosine > 0)
            number = blocks[chosen[found // _EXAMPLES_A_BLOCK]] * _EXAMPLES_A_BLOCK + found % _EXAMPLES_A_BLOCK
            other = number != leave_out
            best, cosines = np.r_[best, number[other]], np.r_[cosines, cosine[found[other]]]
            kept = np.lexsort((best, -cosines))[:k]
            best, cosines, at, many = best[kept], cosines[kept], at + many, many * 2
        return best, cosines


@dataclass
class ToxicityModel:
    """Telling words with their inverse document frequencies, the examples, and what votes are worth."""

    known: dict[str, int]
    idf: np.ndarray
    index: ExampleIndex
    #: Score of a text that shares no telling word with any example.
    unknown: float = 0.0
    #: Scores at evenly spaced votes from 0 to 1.
    worth: np.ndarray = field(default_factory=lambda: np.linspace(0, 1, _VOTE_STEPS + 1))

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        words = np.array(sorted(counts), np.int64)
        weights = (1 + np.log([counts[w] for w in words])) * self.idf[words] if len(words) else np.zeros(0)
        return words, weights / (np.sqrt((weights ** 2).sum()) or 1.0)

    def vote(self, nearest: np.ndarray, cosines: np.ndarray) -> float | None:
        """The share of toxic examples among the nearest, weighted by the inverse of their distances."""
        if not len(nearest):
            return None
        weight = 1 / (1 + _NEAR - np.minimum(cosines, 1.0))
        return float((weight * self.index.toxic[nearest]).sum() / weight.sum())

    def score(self, vote: float | None) -> float:
        return self.unknown if vote is None else float(np.interp(vote, np.linspace(0, 1, len(self.worth)), self.worth))


def draw_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """At most ``examples`` labelled documents as (doc_id, text, toxic), one for each id."""
    named = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    # At most ``examples`` pairs of an id and a label.
    joined = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    return materialize(joined.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")), "examples")


def telling_words(examples: DataFrame, toxic: int, other: int) -> list[tuple[str, int]]:
    """Words whose rates in toxic and other examples differ clearly, each with its number of examples."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic")):
                words = list({m.group() for m in _WORD.finditer(text.as_py().lower())})
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([label.as_py()] * len(words), pa.int32())],
                                                 names=["word", "toxic"])

    a, b = F.col("in_toxic").cast("double"), F.col("in_other").cast("double")
    chi = (toxic + other) * F.pow(a * (other - b) - b * (toxic - a), 2) / ((a + b) * (toxic + other - a - b) * toxic * other)
    counts = (examples.mapInArrow(distinct, "word string, toxic int").groupBy("word")
              .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_other"))
              .where((a + b >= LEAST_EXAMPLES) & (a + b < toxic + other)).withColumn("chi", chi))
    best = counts.where(F.col("chi") >= TELLING).orderBy(F.desc("chi"), "word").limit(TELLING_WORDS)
    return [(r.word, int(r.in_toxic + r.in_other)) for r in best.collect()]


def _rising(toxic: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Shares per step, pooled with the steps below where they would fall."""
    pools: list[list[float]] = []
    for t, n in zip(toxic, of):
        pools.append([t, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            t, n, steps = pools.pop()
            pools[-1] = [pools[-1][0] + t, pools[-1][1] + n, pools[-1][2] + steps]
    return np.repeat([t / n for t, n, _ in pools], [int(steps) for *_, steps in pools])


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Fit on labelled documents: ``labels`` (doc_id, toxic 0 or 1) beside ``docs`` (doc_id, text).

    A fit reads at most ``examples`` of them, drawn by a hash of doc_id. Rows with a null id, label or text teach
    nothing, and rows that repeat an id count once. Without examples of both classes no word is telling, and every
    score is the share of toxic examples, or 0.
    """
    drawn = draw_examples(docs, labels, examples)
    size = {r.toxic: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)
    words = telling_words(drawn, toxic, other) if toxic and other else []
    known = {w: k for k, (w, _) in enumerate(words)}
    idf = np.log((toxic + other) / np.array([n for _, n in words], float))
    share = toxic / max(1, toxic + other)
    nothing = ExampleIndex(np.zeros(0, np.int64), np.zeros(0, np.int64), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), len(words))
    model = ToxicityModel(known, idf, nothing, share)
    if not words:
        return model
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast(model)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.vector(telling_counts(t.as_py(), shared.value.known)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([w for w, _ in found], pa.list_(pa.int64())),
                 pa.array([x for _, x in found], pa.list_(pa.float64()))], names=["doc_id", "toxic", "words", "weights"])

    rows = drawn.select(F.col("doc_id").cast("bigint"), "toxic", "text").mapInArrow(
        vectors, "doc_id bigint, toxic int, words array<bigint>, weights array<double>")
    # Bounded by the examples and their telling words. Examples with the same leading words become neighbours.
    found = rows.orderBy(F.size("words") == 0, "words", "doc_id").toArrow()
    of_words = found["words"].combine_chunks()
    length = np.diff(of_words.offsets.to_numpy())
    flags = found["toxic"].to_numpy().astype(np.int64)
    model.index = ExampleIndex(
        found["doc_id"].to_numpy(), flags,
        (of_words.flatten().to_numpy(), np.repeat(np.arange(len(length)), length), found["weights"].combine_chunks().flatten().to_numpy()),
        len(words))
    return _measure_votes(docs.sparkSession, model, share)


def _measure_votes(spark: SparkSession, model: ToxicityModel, share: float) -> ToxicityModel:
    """Judge every example by the others, and set scores to the shares of toxic ones among those of a like vote."""
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        word, example, weight = m.index.postings
        for batch in batches:
            steps = []
            for number in batch.column("id").to_numpy():
                own = slice(*np.searchsorted(example, [number, number + 1]))
                vote = m.vote(*m.index.nearest(word[own], weight[own], leave_out=number))
                steps.append(-1 if vote is None else round(vote * _VOTE_STEPS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(steps, pa.int32())], names=["id", "step"])

    judged = spark.range(len(model.index.toxic)).mapInArrow(judge, "id bigint, step int").toArrow()
    step, flags = judged["step"].to_numpy() + 1, model.index.toxic[judged["id"].to_numpy()]
    # Each step starts with one example of the usual share.
    of = 1.0 + np.bincount(step, minlength=_VOTE_STEPS + 2)
    toxic = share + np.bincount(step, flags, minlength=_VOTE_STEPS + 2)
    model.unknown, model.worth = float(toxic[0] / of[0]), _rising(toxic[1:], of[1:])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``nearest``, the examples that voted, to all columns.

    Whole texts count, in memory of a few times the longest text. Null and empty texts, and others without a telling
    word, get the share of toxic examples among such texts and no examples. Of equally near examples the first in the
    index vote. Columns of these names that are already there are replaced.
    """
    docs = docs.drop("score", "nearest")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    struct = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column("text"):
                counts = telling_counts(text.as_py(), m.known)
                near, cosines = m.index.nearest(*m.vector(counts)) if counts else ((), ())
                scores.append(m.score(m.vote(near, cosines)))
                evidence.append([{"doc_id": int(m.index.doc_ids[n]), "toxic": int(m.index.toxic[n]), "similarity": min(1.0, float(c))}
                                 for n, c in zip(near, cosines)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(evidence, struct)],
                                             names=[*batch.schema.names, "score", "nearest"])

    added = [T.StructField("score", T.DoubleType()), T.StructField("nearest", T.DataType.fromDDL(_NEIGHBOURS))]
    return docs.mapInArrow(score, T.StructType([*docs.schema, *added]))


def is_held_out(doc_id: Column) -> Column:
    """The fifth of documents that a fit never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document against labelled examples from outside the held-out fifth."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest")

"""Benchmark decontamination: find test items inside training documents.

The items form an inverted index scored by BM25, and every passage of every document is a query against it, answered by
block-max WAND. Each word of a passage has a cursor in its posting list. The highest scores of the lists, summed in order
of where the cursors stand, tell the first place that can reach the threshold: the pivot. All cursors skip to it, and
items are scored only if the highest scores of the words in that block reach the threshold too. Items that score above it
are checked word by word: enough of the question and enough of the answer must stand in the passage in order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

#: Passages are windows of this many words, each starting half a window after the last one.
PASSAGE_WORDS = 128
#: A passage is a candidate from this share of the score that the item reaches against itself.
THRESHOLD = 0.5
#: The share of the word triples of a question, and of an answer, that must occur in the text around a candidate.
#: Shorter ones must occur there as they are.
OVERLAP = 0.5
ITEMS_A_BLOCK = 4
#: Items are indexed in lots of so many words; more items mean more lots, each with a read of the documents, and no larger
#: index in a task. Lots do not change a score.
WORDS_A_LOT = 2_000_000
#: Texts are searched some words at a time, in so many passages at once, which bounds the memory.
_WORDS_AT_ONCE, _PASSAGES_AT_ONCE = 200_000, 1024
_SLACK = 1e-9
#: Highest scores as whole numbers, so that one sort orders them by the places of their cursors.
_UNIT, _PLACE = 1 << 24, 32
_K1, _B = 1.2, 0.75
_MARKS = re.compile(r"[^\w\s]+")
Item = tuple[int, list[str], list[str]]


def words(text: str | None) -> list[str]:
    """Lower-cased words without punctuation."""
    return _MARKS.sub(" ", (text or "").lower()).split()


def _runs(found: list[str], n: int) -> set[tuple[str, ...]]:
    return set(zip(*(found[i:] for i in range(n))))


def _share(part: list[str], near: list[str]) -> float:
    """The share of the part's word triples that occur nearby; a part of one or two words occurs whole or not at all."""
    if not part:
        return 1.0
    n = min(3, len(part))
    runs = _runs(part, n)
    return len(runs & _runs(near, n)) / len(runs)


def _pieces(item: Item) -> list[list[str]]:
    """An item's words, those of long ones in pieces, so that each piece lies whole in some passage."""
    found, half = item[1] + item[2], PASSAGE_WORDS // 2
    return [found[at:at + half] for at in range(0, len(found), half) if at == 0 or len(found) - at >= half // 2]


@dataclass
class Rarity:
    """What BM25 takes from all items together: in how many pieces each word occurs, and the mean length of a piece."""

    held: Counter
    pieces: int = 0
    words: int = 0

    def add(self, item: Item) -> None:
        for piece in _pieces(item):
            self.held.update(set(piece))
            self.pieces += 1
            self.words += len(piece)

    def scores(self, piece: list[str]) -> dict[str, float]:
        """What each word adds to the score of a piece, as a share of the score of the piece against itself."""
        size = _K1 * (1 - _B + _B * len(piece) * self.pieces / self.words)
        score = {t: math.log(1 + (self.pieces - self.held[t] + 0.5) / (self.held[t] + 0.5)) * n * (_K1 + 1) / (n + size)
                 for t, n in Counter(piece).items()}
        total = sum(score.values())
        return {t: s / total for t, s in score.items()}


class ItemIndex:
    """The inverted index of a lot of items (item_id, question words, answer words).

    Pieces of like length are neighbours, since their words have like scores. A posting list holds one entry for each
    block in which the word occurs, with its scores there, and ends with an entry past all blocks.
    """

    def __init__(self, items: list[Item], rarity: Rarity):
        self.items = items
        pieces = sorted(((k, p) for k, item in enumerate(items) for p in _pieces(item)), key=lambda x: len(x[1]))
        self.owner = np.array([k for k, _ in pieces], np.int64)
        self.blocks = -(-len(pieces) // ITEMS_A_BLOCK)
        self.terms: dict[str, int] = {}
        term, place, score = [], [], []
        for k, (_, piece) in enumerate(pieces):
            for t, s in rarity.scores(piece).items():
                term.append(self.terms.setdefault(t, len(self.terms)))
                place.append(k)
                score.append(s)
        place, width = np.array(place, np.int64), self.blocks + 1
        entry = np.array(term, np.int64) * width + place // ITEMS_A_BLOCK
        # The last list, an empty one, serves words that no item has.
        self._entry = np.union1d(entry, np.arange(len(self.terms) + 1) * width + self.blocks)
        self._block = self._entry % width
        self._scores = np.zeros((len(self._entry), ITEMS_A_BLOCK))
        self._scores[np.searchsorted(self._entry, entry), place % ITEMS_A_BLOCK] = score
        self._highest = self._scores.max(axis=1)
        self._first = np.searchsorted(self._entry, np.arange(len(self.terms) + 1) * width)
        self._list_highest = np.ceil(np.maximum.reduceat(self._highest, self._first) * _UNIT).astype(np.int64)

    def _wand(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(passage, piece, score) of all that reach the threshold, for rows of distinct term numbers, a row per passage.

        The passages move on side by side, each from pivot to pivot, until no pivot is left.
        """
        passage, cursor, highest = np.arange(len(terms)), self._first[terms], self._list_highest[terms]
        while len(passage):
            at = self._block[cursor]
            order = np.sort(at << _PLACE | highest, axis=1)
            reached = np.cumsum(order & ((1 << _PLACE) - 1), axis=1) >= int((THRESHOLD - _SLACK) * _UNIT)
            pivot = np.where(reached[:, -1], order[np.arange(len(order)), reached.argmax(axis=1)] >> _PLACE, self.blocks)
            left = pivot < self.blocks
            if not left.all():
                passage, terms, cursor, highest, at, pivot = (x[left] for x in (passage, terms, cursor, highest, at, pivot))
            row, column = np.nonzero(at <= pivot[:, None])
            entry, goal = cursor[row, column], pivot[row]
            behind = np.flatnonzero(self._block[entry] < goal)
            entry[behind] = np.searchsorted(self._entry, terms[row[behind], column[behind]] * (self.blocks + 1) + goal[behind])
            there = self._block[entry] == goal
            cursor[row, column] = entry + there
            row, entry = row[there], entry[there]
            scored = (np.bincount(row, self._highest[entry], len(passage)) >= THRESHOLD - _SLACK)[row]
            row, entry = row[scored], entry[scored]
            for k in range(ITEMS_A_BLOCK if len(row) else 0):
                score = np.bincount(row, self._scores[entry, k], len(passage))
                hit = np.flatnonzero(score >= THRESHOLD - _SLACK)
                yield passage[hit], pivot[hit] * ITEMS_A_BLOCK + k, score[hit]

    def search(self, texts: list[list[str]]) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word of the passage, score) of every passage and item from the threshold on."""
        half, none = PASSAGE_WORDS // 2, len(self.terms)
        # Each text fills whole halves of passages and ends with an empty one.
        size = np.array([-(-len(found) // half) + 1 for found in texts], np.int64)
        start = np.cumsum(size) - size
        halves = np.full((size.sum(), half), none, np.int64)
        for at, found in zip(start, texts):
            halves.reshape(-1)[at * half:at * half + len(found)] = list(map(self.terms.get, found, repeat(none)))
        text = np.repeat(np.arange(len(texts)), size)
        passages = np.setdiff1d(np.arange(len(halves)), start + size - 1)
        for some in np.split(passages, range(_PASSAGES_AT_ONCE, len(passages), _PASSAGES_AT_ONCE)):
            terms = np.sort(np.hstack([halves[some], halves[some + 1]]), axis=1)
            terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = none
            terms.sort(axis=1)
            terms = terms[:, :max(1, int((terms < none).sum(axis=1).max(initial=0)))]
            for passage, piece, score in self._wand(terms):
                at = some[passage]
                yield from zip(text[at].tolist(), self.owner[piece].tolist(), ((at - start[text[at]]) * half).tolist(), score.tolist())

    def leaks(self, texts: list[list[str]]) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item_id, score, question overlap, answer overlap) of every item that a text holds, once each."""
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, item, at, score in self.search(texts):
            _, question, answer = self.items[item]
            size = len(question) + len(answer)
            near = texts[text][max(0, at - size):at + PASSAGE_WORDS + size]
            shares = [_share(part, near) for part in (question, answer)]
            if min(shares) >= OVERLAP:
                best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (min(1.0, score), *shares))
        for (text, item), row in best.items():
            yield text, self.items[item][0], *row


def _index_lots(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of bounded size over all items that have words. The items are read twice, first for what they share."""

    def listed() -> Iterator[Item]:
        for r in items.select("item_id", "question", "answer").toLocalIterator():
            item = r.item_id, words(r.question), words(r.answer)
            if item[1] or item[2]:
                yield item

    rarity, lot, size = Rarity(Counter()), [], 0
    for item in listed():
        rarity.add(item)
    for item in listed():
        lot.append(item)
        size += len(item[1]) + len(item[2])
        if size >= WORDS_A_LOT:
            yield ItemIndex(lot, rarity)
            lot, size = [], 0
    if lot:
        yield ItemIndex(lot, rarity)


def _some_texts(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[list[str]]]]:
    """The ids and words of a batch, some texts at a time; a longer text comes alone or last."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        ids.append(doc_id)
        texts.append(words(text.as_py()))
        size += len(texts[-1])
        if size >= _WORDS_AT_ONCE:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Test items (item_id, question, answer) inside documents (doc_id, text).

    One row per document and item: doc_id, item_id, score, question_overlap, answer_overlap. Whole texts are read.
    Case and punctuation do not count. A null or empty answer asks for the question alone, and the other way
    round; an item without words, or a text without any, is in nothing. Equal items are found each. Other columns
    are ignored. The items travel to the tasks in lots of bounded size.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                        ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])

    def find(index) -> callable:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, texts in _some_texts(batch):
                    rows = [dict(zip(schema.names, (ids[text], *leak))) for text, *leak in index.value.leaks(texts)]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
        return search

    texts, spark = docs.select(F.col("doc_id").cast("long"), "text"), docs.sparkSession
    columns = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], columns)
    for index in _index_lots(items):
        found = found.unionByName(texts.mapInArrow(find(spark.sparkContext.broadcast(index)), columns))
    return found


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark's items. Their text runs on from question to answer, so the last third of the words is the answer."""
    tokens = F.split("text", r"\s+")
    cut = F.ceil(F.size(tokens) * 2 / 3).cast("int")
    return read_table(spark, tables_dir, "benchmark").where("text is not null").select(
        "item_id", F.array_join(F.slice(tokens, F.lit(1), cut), " ").alias("question"),
        F.array_join(F.slice(tokens, cut + 1, F.size(tokens)), " ").alias("answer"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), benchmark_items(spark, tables_dir))

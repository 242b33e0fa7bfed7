"""Encoding into sub-word pieces with merge dropout, and exact decoding.

Text is split into characters, and an agenda merges neighbours, best-scored piece first. With dropout, a hash of seed,
document, place of the word and number of the merge decides for every candidate merge whether it is skipped. So a seed
always gives the same segmentation, another seed another one, a changed word leaves the others as they were, and
each segmentation decodes to the same text. The hashes of many words are worked out at once; only words with a skipped
merge are looked at one by one.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.tables import read_table

DROPOUT = 0.1
#: Memory for segmented words in a task, about; it is emptied when it is full and when the task ends.
REMEMBERED_BYTES = 96 << 20
#: What remembering a word takes beside its letters, about.
_ENTRY_BYTES = 400
#: Words of up to so many letters are merged together, longer ones than the last one by one.
_ALIKE = (7, 10, 14, 20, 32)
_WORDS_AT_ONCE = 1 << 15
_SPACE = "▁"
#: Two pieces, or a rank and a place in a word, make one number; a merged place is gone.
_PAIR, _GONE, _NO_RANK = 32, -1, 1 << 40
#: Odd multipliers that spread places, merge numbers and their mixture over 64 bits.
_PLACE, _NUMBER, _FIRST, _SECOND = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


class Pieces:
    """The pieces of a SentencePiece model of the merge type, with byte fallback."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        import sentencepiece

        self.model = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.names = names = [sp.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        ids = {names[i]: i for i in normal}
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self._fallback = frozenset((*self.byte_ids.values(), sp.unk_id()))
        self.bytes = [b""] * size
        for i in normal:
            self.bytes[i] = names[i].replace(_SPACE, " ").encode()
        for b, i in self.byte_ids.items():
            self.bytes[i] = bytes([b])
        # What stands for a character before any merge: its piece, or a negative number if it is none. A space mark that
        # is part of the text is none, so it is written as bytes.
        self._characters = -2 - np.arange(sys.maxunicode + 1, dtype=np.int64)
        for c in ids:
            if len(c) == 1 and c != _SPACE:
                self._characters[ord(c)] = ids[c]
        self._characters[ord(" ")] = ids[_SPACE]
        # Every way to merge two pieces, and the rank of the result among all pieces, best score first.
        self._of_rank = np.array(sorted(normal, key=lambda i: -sp.get_score(i)) + [0])
        self._merges = merges = {
            ids[name[:k]] << _PAIR | ids[name[k:]]: rank for rank, name in enumerate(names[i] for i in self._of_rank[:-1].tolist())
            for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids}
        self._pairs = np.array(sorted(merges) + [1 << 62])
        self._ranks = np.array([merges[p] for p in self._pairs[:-1].tolist()] + [_NO_RANK])
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.dropout, self.seed = dropout, seed
        # Pieces hold spaces at their start only, so no merge crosses into a word; none crosses a line end in no piece.
        ends = "" if any("\n" in p for p in ids) else r"\n"
        self.words = re.compile(rf"{ends or '(?!)'}| *[^ {ends}]+| +")
        self.known: dict[str, tuple[int, bytes]] = {}
        self._taken = 0

    def forget(self) -> None:
        """Free the memory of segmented words."""
        self.known.clear()
        self._taken = 0

    def _skipped(self, key: np.ndarray, place: np.ndarray, number: np.ndarray | int) -> np.ndarray:
        """Whether candidate merges are skipped: by key of the text, place of the word in it and number in the word."""
        x = np.asarray(number, np.uint64) * _NUMBER + place.astype(np.uint64) * _PLACE + key
        x = (x ^ x >> np.uint64(30)) * _FIRST
        x = (x ^ x >> np.uint64(27)) * _SECOND
        return (x ^ x >> np.uint64(31)) >> np.uint64(11) < np.uint64(min(1.0, self.dropout) * 2.0 ** 53)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of what pairs of neighbours merge into; ``_NO_RANK`` where they do not."""
        pair = np.where((left < 0) | (right < 0), 1 << 62, left << _PAIR | right)
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._ranks[at], _NO_RANK)

    def merge(self, words: list[str], key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all these words one after the other, and how many each has; negative ones are characters that are no piece.

        Each word has an agenda of its own: its candidates are the pairs of neighbours that form a piece, and the best
        one, of equals the first, is next. All words take a step at a time. A skipped pair stays apart until one of
        the two grows.
        """
        length = np.array([len(w) for w in words])
        width = int(length.max(initial=1)) + 1
        letters = self._characters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]
        parts = np.full((len(words), width), _GONE, np.int64)
        parts[np.arange(width) < length[:, None]] = letters
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        done, row, step = parts, np.arange(len(words)), 0
        while len(row):
            at = ranks.argmin(axis=1)
            every = np.arange(len(row))
            rank = ranks[every, at]
            busy = rank < _NO_RANK
            if not busy.all():
                done[row[~busy], :parts.shape[1]] = parts[~busy]
                row, parts, ranks, at, rank = row[busy], parts[busy], ranks[busy], at[busy], rank[busy]
                every = every[:len(row)]
            skip = self._skipped(key[row], place[row], step) if self.dropout > 0 else np.zeros(len(row), bool)
            ranks[every[skip], at[skip]] = _NO_RANK
            merged, at = every[~skip], at[~skip]
            # The right neighbour goes; all behind it move up.
            columns = np.arange(parts.shape[1] - 1)
            behind = np.minimum(columns + (columns > at[:, None]), parts.shape[1] - 1)
            moved = np.take_along_axis(parts[merged], behind, 1)
            moved[np.arange(len(merged)), at] = self._of_rank[rank[~skip]]
            parts[merged, :-1], parts[merged, -1] = moved, _GONE
            behind = np.minimum(columns + (columns > at[:, None]), ranks.shape[1] - 1)
            ranks[merged] = np.take_along_axis(ranks[merged], behind, 1)
            ranks[merged, at] = self._rank(parts[merged, at], parts[merged, at + 1])
            inner = at > 0
            merged, at = merged[inner], at[inner] - 1
            ranks[merged, at] = self._rank(parts[merged, at], parts[merged, at + 1])
            step += 1
        kept = done != _GONE
        return done[kept], kept.sum(axis=1)

    def merge_long(self, word: str, key: int | None = None, place: int = 0) -> list[int]:
        """The same for one word of any length: the agenda is a heap, and neighbours are linked. Without a key nothing is skipped."""
        parts, merges = self._characters[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")].tolist(), self._merges
        n, pair = len(parts), lambda i, j: merges.get(parts[i] << _PAIR | parts[j])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [rank << _PAIR | i for i in range(n - 1) if (rank := pair(i, i + 1)) is not None]
        heapify(agenda)
        skips = repeat(False) if key is None else chain.from_iterable(
            self._skipped(np.uint64(key), np.array([place]), np.arange(k, k + 4096)).tolist() for k in count(0, 4096))
        while agenda:
            rank, i = divmod(heappop(agenda), 1 << _PAIR)
            if parts[i] == _GONE or (j := after[i]) >= n or pair(i, j) != rank or next(skips):
                continue
            parts[i], parts[j], after[i] = int(self._of_rank[rank]), _GONE, after[j]
            if (j := after[i]) < n:
                before[j] = i
                if (rank := pair(i, j)) is not None:
                    heappush(agenda, rank << _PAIR | i)
            if (j := before[i]) >= 0 and (rank := pair(j, i)) is not None:
                heappush(agenda, rank << _PAIR | j)
        return [p for p in parts if p != _GONE]

    def _whole(self, words: list[str]) -> list[tuple[int, bytes]]:
        """Of all these words, the number of merges when none is skipped, and the ids then. Words that were seen are remembered."""
        known = self.known
        if self._taken > REMEMBERED_BYTES:
            self.forget()
        new = list({w for w in words if w not in known})
        # The model's own encoder serves words behind a single space; it puts that space before them.
        usual = [w for w in new if len(w) > 1 and w[0] == " " != w[1] and _SPACE not in w]
        found = dict(zip(usual, self.model.encode([w[1:] for w in usual], num_threads=1) if usual else ()))
        for w in new:
            parts = found.get(w)
            if parts is None or not self._fallback.isdisjoint(parts):
                parts = self.merge_long(w)
                known[w] = len(w) - len(parts), self._packed(parts)
            else:
                known[w] = len(w) - len(parts), array(self.dtype.char, parts).tobytes()
            self._taken += _ENTRY_BYTES + 4 * len(w)
        return [known[w] for w in words]

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Ids of whole texts; an empty text has none. Texts of different keys draw apart."""
        split = [self.words.findall(" " + t) if t else [] for t in texts]
        many = np.array([len(w) for w in split], np.int64)
        words, ends = list(chain.from_iterable(split)), np.cumsum(many)
        key, place = np.repeat(self._key(keys), many), np.arange(len(words)) - np.repeat(ends - many, many)
        ids: list[bytes] = []
        for at in range(0, len(words), _WORDS_AT_ONCE):
            here = slice(at, at + _WORDS_AT_ONCE)
            ids += self._encode(words[here], key[here], place[here])
        return [np.frombuffer(b"".join(ids[end - n:end]), self.dtype) for n, end in zip(many.tolist(), ends.tolist())]

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        return self.encode_all([text], [key])[0]

    def _encode(self, words: list[str], key: np.ndarray, place: np.ndarray) -> list[bytes]:
        whole = self._whole(words)
        ids = [x for _, x in whole]
        if self.dropout <= 0:
            return ids
        # Most words have no skipped merge and stay as they are.
        merges = np.array([n for n, _ in whole])
        word = np.repeat(np.arange(len(words)), merges)
        number = np.arange(len(word)) - np.repeat(np.cumsum(merges) - merges, merges)
        varied = np.unique(word[self._skipped(key[word], place[word], number)])
        long = np.array([len(words[k]) > _ALIKE[-1] for k in varied.tolist()], bool)
        for k in varied[long].tolist():
            ids[k] = self._packed(self.merge_long(words[k], int(key[k]), int(place[k])))
        letters = np.array([len(words[k]) for k in varied.tolist()], np.int64)
        for above, most in zip((0, *_ALIKE), _ALIKE):
            alike = varied[(letters > above) & (letters <= most)]
            if not len(alike):
                continue
            parts, many = self.merge([words[k] for k in alike.tolist()], key[alike], place[alike])
            ends = np.cumsum(many).tolist()
            packed, size = parts.astype(self.dtype).tobytes(), self.dtype.itemsize
            odd = np.logical_or.reduceat(parts < 0, np.cumsum(many) - many).tolist()
            for k, start, end, is_odd in zip(alike.tolist(), [0, *ends], ends, odd):
                ids[k] = self._packed(parts[start:end].tolist()) if is_odd else packed[start * size:end * size]
        return ids

    def _packed(self, parts: list[int]) -> bytes:
        if min(parts, default=0) < 0:
            parts = [i for p in parts for i in ([p] if p >= 0 else [self.byte_ids[b] for b in chr(-2 - p).encode("utf-8", "surrogatepass")])]
        return array(self.dtype.char, parts).tobytes()

    def segment(self, word: str, key: int = 0) -> list[str]:
        """Pieces of a word that stands alone; those that are no piece of the model are single characters."""
        parts, _ = self.merge([word], self._key([key]), np.zeros(1, np.int64))
        return [self.names[p] if p >= 0 else chr(-2 - p) for p in parts.tolist()]

    def _key(self, keys: list[int]) -> np.ndarray:
        return np.array([(k ^ self.seed * 0xA0761D6478BD642F) & (1 << 64) - 1 for k in keys], np.uint64)

    def decode(self, ids: np.ndarray) -> str:
        """The exact text of ``encode``, under any seed."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def _pieces(model: bytes, dropout: float, seed: int) -> Pieces:
    """One for each Python worker; what it remembers of words lasts for a task."""
    return Pieces(model, dropout, seed)


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Add ``piece_ids`` and ``decodes`` to all columns of ``docs`` (doc_id, text).

    ``decodes`` tells whether the ids give the text back. A null text has null ids and a null ``decodes``; an empty one has
    no ids. Rows of equal doc_id and text get equal ids. Columns of these names that are already there are replaced.
    """
    names = ("piece_ids", "decodes")
    docs = docs.drop(*names)
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model, dropout, seed)
        try:
            yield from encode_batches(pieces, batches)
        finally:
            pieces.forget()

    def encode_batches(pieces: Pieces, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = some.column("text").to_pylist()
                # Documents without an id draw by their text.
                keys = [xxhash.xxh64_intdigest(str(k) if k is not None else t or "") for k, t in zip(some.column("doc_id").to_pylist(), texts)]
                ids = [None if t is None else i for t, i in zip(texts, pieces.encode_all([t or "" for t in texts], keys))]
                same = [None if t is None else pieces.decode(i) == t for i, t in zip(ids, texts)]
                added = [pa.array([None if i is None else i.astype(np.int32) for i in ids], pa.list_(pa.int32())), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*some.columns, *added], names=[*batch.schema.names, *names])

    added = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decodes", T.BooleanType())]
    return docs.mapInArrow(encode, T.StructType([*docs.schema, *added]))


def piece_model(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids under merge dropout, with their number and whether they decode to the text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, piece_model(tokenizer_dir)).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "decodes", "piece_ids")

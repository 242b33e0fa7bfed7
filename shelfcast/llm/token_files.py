"""Token files: documents as token ids in Arrow files of equal-length sequences.

All documents form one stream of ids in ascending ``doc_id`` order, each closed by an end id. The stream is
written as Arrow IPC files whose record batches hold fixed-size lists, ids beside a mask of the same shape.
A reader maps a file into memory and takes any sequence from it without copying or decoding. A second file
beside each one lists its documents. Sequences at the end of a file are padded; the mask is false there.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize, scratch_path
from shelfcast.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEQUENCES_A_BATCH = 64
#: Words whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000
_TEXTS_AT_ONCE = 1000

PART = "part string, first_doc_id long, documents long, tokens long"


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI, for use inside tasks."""
    local = re.sub(r"^file:/+", "/", uri)
    return (pafs.LocalFileSystem(), local) if local.startswith("/") else pafs.FileSystem.from_uri(uri)


class WordIds(dict):
    """Ids of words, as bytes, for a tokenizer that lower-cases, drops white space and splits letters from marks.

    Such a tokenizer encodes every word alone, so each distinct word goes through it once.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        # A capital whose small form brings a mark along, as İ, is not split from the punctuation behind it.
        if letters != word and letters.isalpha() and letters.lower().isalpha():
            ids = self[letters] + self[word[len(letters):]]
        elif word.isascii() and word.isalpha():
            lower = word.lower()
            ids = self[lower] if lower != word else np.array([t.id for t in self.model.tokenize(word)], self.dtype).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """One for each Python worker, which keeps its words from task to task."""
    return WordIds(tokenizer_json)


class _SequenceWriter:
    """Cuts a stream of ids into equal sequences and writes them in equal batches."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.dtype, self.length, self.pending = dtype, length, bytearray()
        ids, mask = pa.list_(pa.from_numpy_dtype(dtype), length), pa.list_(pa.bool_(), length)
        self.schema = pa.schema([("ids", ids), ("mask", mask)])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.pending += ids
        size = self.length * SEQUENCES_A_BATCH * self.dtype.itemsize
        whole = len(self.pending) // size * size
        for at in range(0, whole, size):
            self._write(np.frombuffer(bytes(self.pending[at:at + size]), self.dtype))
        del self.pending[:whole]

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
        padded[:len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, np.arange(len(padded)) < len(ids))]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.pending:
            self._write(np.frombuffer(bytes(self.pending), self.dtype))
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode documents (doc_id, text) into token files in ``folder``; returns the list of parts.

    The tokenizer must be of the kind that ``WordIds`` serves. Null text is empty: only the end id. Null ``doc_id`` comes first;
    rows with equal ids stay next to each other. Other columns are ignored. An empty table gives no parts.
    Every attempt of a task writes files under new names, and only those of finished tasks are listed, so a
    lost executor leaves at most files that nobody reads. ``start`` is the number of ids before the part.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_json)
        dtype, end = words.dtype, np.array([end_id], words.dtype).tobytes()
        filled = (b for b in batches if b.num_rows)
        first = next(filled, None)
        if first is None:
            return
        fs, root = open_folder(folder)
        fs.create_dir(root, recursive=True)
        part, documents, tokens = uuid.uuid4().hex, 0, 0
        index = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        with fs.open_output_stream(f"{root}/{part}.ids.arrow") as ids_sink, \
                fs.open_output_stream(f"{root}/{part}.docs.arrow") as docs_sink:
            sequences, listed = _SequenceWriter(ids_sink, dtype, length), pa.ipc.new_file(docs_sink, index)
            for batch in chain([first], filled):
                for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    some = batch.slice(at, _TEXTS_AT_ONCE)
                    ids = [words.encode(t or "") + end for t in some.column("text").to_pylist()]
                    sequences.add(b"".join(ids))
                    sizes = [len(x) // dtype.itemsize for x in ids]
                    listed.write_batch(pa.record_batch([some.column("doc_id"), pa.array(sizes, pa.int64())], schema=index))
                    documents, tokens = documents + len(ids), tokens + sum(sizes)
            sequences.close()
            listed.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "first_doc_id": first.column("doc_id")[0].as_py(),
                                           "documents": documents, "tokens": tokens}])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    parts = materialize(ordered.mapInArrow(write, PART), "token-parts")
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenFile:
    """Sequences of one file by number, as views of the mapped file: ``ids, mask = file[k]``."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(path))
        self.rows = self.file.get_batch(0).num_rows if self.file.num_record_batches else 1

    def __getitem__(self, k: int) -> tuple[np.ndarray, pa.Array]:
        batch = self.file.get_batch(k // self.rows)
        ids, mask = (batch.column(c)[k % self.rows].values for c in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask


def _document_ids(fs: pafs.FileSystem, path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of every document of a part, in order, with one batch of sequences in memory at a time."""
    with fs.open_input_file(f"{path}.ids.arrow") as ids_source, fs.open_input_file(f"{path}.docs.arrow") as docs_source:
        sequences, docs = pa.ipc.open_file(ids_source), pa.ipc.open_file(docs_source)

        def stream() -> Iterator[np.ndarray]:
            for k in range(sequences.num_record_batches):
                b = sequences.get_batch(k)
                ids, mask = (b.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
                yield ids[mask]

        batches, rest = stream(), np.empty(0, np.uint16)
        for k in range(docs.num_record_batches):
            for doc_id, n in zip(*(c.to_pylist() for c in docs.get_batch(k).columns)):
                held = [rest]
                while (have := sum(map(len, held))) < n:
                    held.append(next(batches))
                ids = np.concatenate(held) if len(held) > 1 else rest
                rest = ids[n:]
                yield doc_id, ids[:n]


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Read token files back: doc_id, start, n_tokens and a checksum of the ids, per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        names = ("doc_id", "start", "n_tokens", "ids_crc32")
        types = [pa.int64()] * 4
        for batch in batches:
            for part, start in zip(batch.column("part").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc_id, ids in _document_ids(fs, f"{root}/{part}"):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    spread = parts.select("part", "start").repartition(max(1, parts.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files under the checkpoint folder and list them as the files hold them."""
    folder = scratch_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=1)
    return read_token_files(parts, folder)

"""Token counts: the exact distribution of encoded document lengths, and what follows from it.

Documents are counted by encoded length once. Sums over the longer documents then answer, for every
context limit, how many tokens fit, how many are cut off and which share of the documents is whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of this many characters is encoded apart, since the pattern is matched by recursion. The classes are the pattern's.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def encoded_length(text: str, encoding: tiktoken.Encoding) -> int:
    """Tokens of a whole text, whatever it holds."""
    total, at = 0, 0
    for run in _LONG_SPACE.finditer(text):
        # The last space before a word belongs to the word.
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def piece_encoding(ranks_file: bytes) -> tiktoken.Encoding:
    """The byte-level encoding of a ranks file's content."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_lengths(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Documents by encoded length: n_tokens, documents.

    Every whole ``text`` is encoded; a null or empty text has no tokens. Other columns are ignored, and
    repeated rows count as often as they occur. Tasks send one row per length, not per document.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = piece_encoding(ranks)
        counts: Counter[int] = Counter()
        for batch in batches:
            counts.update(encoded_length(t.as_py() or "", encoding) for t in batch.column("text"))
        yield pa.record_batch([pa.array(x, pa.int64()) for x in (list(counts), list(counts.values()))],
                              names=["n_tokens", "documents"])

    counted = docs.select("text").mapInArrow(lengths, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def length_table(counts: DataFrame) -> DataFrame:
    """Per distinct length, the totals of a context limit of that length.

    longer_documents and longer_tokens cover what exceeds the limit; whole_share is the share of documents
    that fit (the length is therefore the quantile of that share); truncated_tokens is what remains of the
    corpus when every document is cut at the limit. One task sorts the distinct lengths, whose number grows
    with the longest document and not with the corpus.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_tokens") * F.col("documents")
    suffix = lambda c: F.coalesce(F.sum(c).over(longer), F.lit(0))
    total = counts.agg(F.sum("documents").alias("all_documents"), F.sum(tokens).alias("all_tokens"))
    sums = counts.select("n_tokens", "documents", suffix("documents").alias("longer_documents"),
                         suffix(tokens).alias("longer_tokens"))
    return sums.join(F.broadcast(total)).select(
        "*",
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("whole_share"),
        (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"))


def at_limits(table: DataFrame, limits: Iterable[int]) -> dict[int, tuple[int, int]]:
    """(tokens kept, documents cut) for any context limits, from the length table."""
    limits = list(limits)
    below = lambda n: F.max_by(F.struct("all_tokens", "longer_tokens", "longer_documents"),
                               F.when(F.col("n_tokens") <= n, F.col("n_tokens")))
    row = table.agg(F.max("all_documents"), *(below(n) for n in limits)).first()
    found = {}
    for n, sums in zip(limits, row[1:]):
        cut = row[0] or 0 if sums is None else sums["longer_documents"]
        kept = 0 if sums is None else sums["all_tokens"] - sums["longer_tokens"]
        found[n] = (kept + n * cut, cut)
    return found


def quantile(table: DataFrame, share: float) -> int | None:
    """The smallest length that at least this share of the documents does not exceed; null without documents."""
    return table.agg(F.min(F.when(F.col("whole_share") >= share, F.col("n_tokens")))).first()[0]


def document_lengths(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The length table of all documents under the byte-level vocabulary."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_table(count_lengths(read_table(spark, tables_dir, "documents"), ranks))

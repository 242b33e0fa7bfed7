"""Grouping of spelling variants: rare words that are one edit away from a frequent one.

Two words one inserted, deleted or replaced letter apart share most of their text. The shorter word contributes chunks,
the longer one its grams at the same places, where all behind the edit may have shifted by one. Cut in two disjoint
chunks, a word keeps one of them whole; the chunk that holds the edit is cut in two again, so that three quarters of
the word are known to agree. Words join on these quarters, and an exact comparison follows. No word is compared with
all that share a common beginning, however frequent that is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize

#: Words are runs of Latin letters, compared with A-Z in lower case.
RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}
LEAST_LETTERS, LEAST_OCCURRENCES = 7, 2
#: A word's form occurs at least this many times as often.
DOMINANCE = 10
#: Different words counted in a task before their counts are passed on.
_COUNTED_AT_ONCE = 100_000


def count_words(docs: DataFrame) -> DataFrame:
    """Words of ``LEAST_LETTERS`` or more letters in column ``text``, with their occurrences ``n``, from ``LEAST_OCCURRENCES``.

    Whole texts count; null and empty ones have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                words = (m.group() for m in RUN.finditer((text.as_py() or "").translate(LOWER)))
                found.update(w for w in words if len(w) >= LEAST_LETTERS)
                if len(found) > _COUNTED_AT_ONCE:
                    yield counted()
                    found.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def _three_quarters(word: Column, length: Column) -> list[Column]:
    """Numbers of what is left of a word of this length without each of its quarters.

    Of a longer word, the part before the quarter is taken from its start and the part behind it from its end.
    """
    half = F.shiftright(length, 1)
    cuts = [F.lit(0), F.shiftright(half, 1), half, half + F.shiftright(length - half, 1), length]
    return [F.xxhash64(length, F.lit(k), F.left(word, cuts[k]), F.right(word, length - cuts[k + 1])) for k in range(4)]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near, n of near) that differ by exactly one inserted, deleted or replaced letter, both ways."""
    length = F.length("word")
    grams = _three_quarters(F.col("word"), length)
    shorter = words.select("word", "n", F.explode(F.array(*grams)).alias("part"))
    longer = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                          F.explode(F.array(*grams, *_three_quarters(F.col("word"), length - 1))).alias("part"))
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    pairs = shorter.join(longer, "part").where(once & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    way = lambda a, b, n: F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col(n).alias("near_n"))
    return pairs.select(F.inline(F.array(way("word", "other", "other_n"), way("other", "word", "n"))))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Every step doubles the forms followed, and each form is ten times as frequent."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(words: DataFrame) -> DataFrame:
    """One row per word of ``words`` (word, n; no word twice): its form, root, n, n_near and form_n.

    A word's form is its near word of largest n, of several the first in code-point order, if that is at least
    ``DOMINANCE`` times its own n; else null. Its root is where the forms lead, the word itself if it has none.
    ``n_near`` counts its near words. An empty table gives an empty one.
    """
    words = materialize(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.least")).alias("form_n"))
    dominant = F.col("form_n") >= DOMINANCE * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", F.when(dominant, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(dominant, F.col("form_n")).alias("form_n")), "formed-words")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of all texts; see ``count_words`` and ``group_spellings``."""
    return group_spellings(count_words(docs))

"""Near duplicates: an exact similarity join on shingles of five words.

Two documents link when their shingle sets have a Jaccard similarity of 0.75 or more. All shingles stand in one
global order, rare ones first. A pair that links shares one of its rarest shingles, which finds the
candidates. A short sketch of each set tells of most candidates that they cannot link. For the others the shingles are
cut into fragments; the overlap of a pair is counted in each fragment apart, and the counts are summed. Shingles take
much more room than the text they come from, so they are never kept, but made anew where they are needed. Equal sets are compared once, and within a group that is already connected no further
pair is looked at, so a group of copies costs as much as its size and not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

WORDS = 5
#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
FRAGMENTS = 4
#: Shingles are numbers of 64 bits. Their first _SHORT_BITS find candidates only: shingles that share them add pairs to
#: compare, and lose none. Frequencies are counted in 2 ** _CELL_BITS cells, which tell hot shingles apart.
_GRAM_BITS, _SHORT_BITS, _CELL_BITS = 64, 40, 21
#: The sets that hold a shingle this hot are dealt over so many parts; the sets of any other shingle fit in one task.
_SPREAD_HEAT, _SPREAD_PARTS = 7, 64
#: A posting's spot packs how hot the set is on average, its size, and the shingle's place in its order.
_SIZE_BITS, _AT_BITS = 26, 25
_ROWS_AT_ONCE = 500
_MIX = [np.uint64(xxhash.xxh64_intdigest(str(k)) | 1) for k in range(WORDS + 1)]


def shingles(text: str | None) -> np.ndarray:
    """Sorted numbers of the distinct shingles; fewer words than five form one shingle, and no words none.

    A-Z are lower-cased, and words end at ASCII white space only.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - WORDS + 1)
    mixed = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for k in range(min(WORDS, len(h))):
        mixed = (mixed + h[k:k + n]) * _MIX[k]
        mixed ^= mixed >> np.uint64(32)
    mixed = np.sort(mixed * _MIX[-1])
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def _pack(grams: np.ndarray) -> bytes:
    return grams.astype("<u8").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u8")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in small parts, since each step holds several copies of what it works on."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(at, _ROWS_AT_ONCE)


def _sketch(grams: np.ndarray) -> bytes:
    """A bit for each class of shingles that occurs, with one to two classes a shingle. Half as many classes are the halves joined by or."""
    classes = 1 << max(3, (len(grams) - 1).bit_length())
    marks = np.zeros(classes, np.uint8)
    marks[(grams >> np.uint64(8)).astype(np.int64) & (classes - 1)] = 1
    return np.packbits(marks, bitorder="little").tobytes()


def _most_common(a: bytes, b: bytes, size_a: int, size_b: int) -> int:
    """The most shingles that sets of these sketches and sizes can share: each class that only one of them has holds one that the other lacks."""
    short = min(len(a), len(b))
    x, y = (np.bitwise_or.reduce(np.frombuffer(s, np.uint8).reshape(-1, short), axis=0) for s in (a, b))
    return min(size_a - int(np.bitwise_count(x & ~y).sum()), size_b - int(np.bitwise_count(y & ~x).sum()))


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, set_id (equal for equal sets, null for an empty one), size and sketch of the shingle set, and the text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            found = [shingles(t.as_py()) for t in some.column("text")]
            ids = [xxhash.xxh64_intdigest(_pack(g)) - (1 << 63) if len(g) else None for g in found]
            yield pa.record_batch([some.column("doc_id"), pa.array(ids, pa.int64()), pa.array(map(len, found), pa.int64()),
                                   pa.array(map(_sketch, found), pa.binary()), some.column("text")],
                                  names=["doc_id", "set_id", "size", "sketch", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        sets, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, set_id long, size long, sketch binary, text string")


def _hot_cells(sets: DataFrame) -> np.ndarray:
    """By cell of the shingle numbers: 0, or higher the more often the cell's shingles occur beyond the average.

    The table has a fixed size. Tasks send their counts in blocks, which are summed apart.
    """
    cells, blocks = 1 << _CELL_BITS, 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, (shingles(text.as_py()) >> np.uint64(_GRAM_BITS - _CELL_BITS)).astype(np.int64), 1)
        parts = [c.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for c in np.split(counts, blocks)]  # alike bytes together pack well
        yield pa.record_batch([pa.array(range(blocks), pa.int32()), pa.array(parts, pa.binary())], names=["block", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"block": rows["block"][:1], "counts": [total.tobytes()]})

    summed = sets.select("text").mapInArrow(count, "block int, counts binary").groupBy("block").applyInPandas(add, "block int, counts binary")
    parts = dict(summed.collect())
    counts = np.concatenate([np.frombuffer(parts[b], np.int64) for b in range(blocks)]) if parts else np.zeros(cells)
    usual = max(1.0, float(np.median(counts)))
    return np.log2(1 + np.maximum(0, counts - usual) / (4 * usual ** 0.5)).astype(np.uint8)


def _ordered(grams: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Places in the global order: how hot the shingle is, then its short number. Different shingles can share a place."""
    heat = hot[(grams >> np.uint64(_GRAM_BITS - _CELL_BITS)).astype(np.int64)].astype(np.uint64)
    return np.sort(heat << np.uint64(_SHORT_BITS) | grams >> np.uint64(_GRAM_BITS - _SHORT_BITS))


def _least_overlap(a: Column, b: Column) -> Column:
    return F.ceil(PERCENT * (a + b) / (100 + PERCENT))


def _size(spot: Column) -> Column:
    return F.shiftright(spot, _AT_BITS).bitwiseAND((1 << _SIZE_BITS) - 1)


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and places leave room for a link whose first common shingle is this one."""
    at = lambda c: F.col(f"{c}.spot").bitwiseAND((1 << _AT_BITS) - 1)
    sizes = [_size(F.col(f"{c}.spot")) for c in (a, b)]
    return F.least(sizes[0] - at(a), sizes[1] - at(b)) >= _least_overlap(*sizes)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For pairs (a, b): how many shingles they have in common.

    Only sets that occur in a pair are sent. A bit for each possible remainder of a set_id tells which these are; a
    set that shares its remainder with one of them is sent in vain, and joins with nothing.
    """
    bits = 24
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.col("id").bitwiseAND((1 << bits) - 1).alias("id"))
    wanted = np.zeros(1 << bits - 6, np.int64)
    for word, mask in ids.groupBy((F.shiftright("id", 6)).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))"))).toLocalIterator():
        wanted[word] = mask
    wanted = sets.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted_bits, sent = np.unpackbits(wanted.value.view(np.uint8), bitorder="little"), set()
        for some in _slices(batches):
            rows = []
            for k, text in zip(some.column("set_id").to_pylist(), some.column("text")):
                if wanted_bits[k % (1 << bits)] and k not in sent:
                    sent.add(k)
                    whole = shingles(text.as_py())
                    fragment = whole & np.uint64(FRAGMENTS - 1)
                    rows += [(k, f, _pack(whole[fragment == f])) for f in range(FRAGMENTS)]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))],
                                  names=["set_id", "fragment", "grams"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            common = [len(np.intersect1d(_unpack(x.as_py()), _unpack(y.as_py()), assume_unique=True))
                      for x, y in zip(some.column("left"), some.column("right"))]
            yield pa.RecordBatch.from_arrays([*some.columns[:2], pa.array(common, pa.int64())], names=["a", "b", "common"])

    cuts = (sets.select("set_id", "text").mapInArrow(cut, "set_id long, fragment int, grams binary")
            .dropDuplicates(["set_id", "fragment"]))
    side = lambda c, name: cuts.select(F.col("set_id").alias(c), "fragment", F.col("grams").alias(name))
    spread = pairs.select("a", "b", F.explode(F.array(*[F.lit(f) for f in range(FRAGMENTS)])).alias("fragment"))
    joined = spread.join(side("a", "left"), ["a", "fragment"]).join(side("b", "right"), ["b", "fragment"])
    counted = joined.select("a", "b", "left", "right").mapInArrow(count, "a long, b long, common long")
    return counted.groupBy("a", "b").agg(F.sum("common").alias("common"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b, size_a, size_b) that link. Shingles are compared only where the sketches leave room for a link."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            columns = [some.column(c).to_pylist() for c in ("left", "right", "size_a", "size_b", "least")]
            room = [_most_common(*of_pair) >= least for *of_pair, least in zip(*columns)]
            yield some.select(["a", "b", "size_a", "size_b"]).filter(pa.array(room, pa.bool_()))

    least = _least_overlap(F.col("size_a"), F.col("size_b"))
    sketches = sets.select("set_id", "sketch").dropDuplicates(["set_id"])
    side = lambda c, name: sketches.select(F.col("set_id").alias(c), F.col("sketch").alias(name))
    joined = pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").withColumn("least", least)
    close = materialize(joined.mapInArrow(possible, "a long, b long, size_a long, size_b long"), "pairs")
    return _overlaps(close, sets).join(close, ["a", "b"]).where(F.col("common") >= least).select("a", "b")


def connect(links: DataFrame) -> DataFrame:
    """(node, label) for links (a, b): the smallest node that links reach. Labels pass to neighbours, then to the label's own label."""
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(near, labels["node"] == near["a"]).select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        own = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = materialize(nearer.join(own, "label").select("node", F.least("label", "further").alias("label"), "old"), "labels")
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels


def link_documents(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    A document without words, or with a null text, has no shingles and links with nothing; its component is
    itself. Repeated rows link with each other. A null ``doc_id`` names a component only when it has no other.
    Other columns are ignored. No documents, no rows.
    """
    spark = docs.sparkSession
    sets = materialize(_shingle_sets(docs), "shingle-sets", compression="zstd")
    filled = sets.where("set_id is not null")
    hot = spark.sparkContext.broadcast(_hot_cells(filled))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for some in _slices(batches):
            parts = []
            for k, text in zip(some.column("set_id").to_pylist(), some.column("text")):
                if k not in sent:
                    sent.add(k)
                    order = _ordered(shingles(text.as_py()), hot.value)
                    first = order[:len(order) - -(-PERCENT * len(order) // 100) + 1]
                    at = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
                    heat = min(4095, int(100 * (order >> np.uint64(_SHORT_BITS)).mean()))
                    parts.append((first[at].astype(np.int64), np.full(len(at), k), (heat << _SIZE_BITS + _AT_BITS) + (len(order) << _AT_BITS) + at))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 3
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["gram", "id", "spot"])

    # 1. Each set is compared with one that shares one of its rarest shingles: the hottest, which holds most of what the
    #    others have in common and so stands in the middle of a group of edited copies.
    rare = filled.select("set_id", "text").mapInArrow(rarest, "gram long, id long, spot long")
    one = F.struct(F.shiftright("spot", _SIZE_BITS + _AT_BITS).alias("heat"), "id", "spot")
    spread = F.shiftright("gram", _SHORT_BITS) >= _SPREAD_HEAT
    part = F.when(spread, F.col("id").bitwiseAND(_SPREAD_PARTS - 1)).otherwise(0)
    ends = (rare.select("gram", part.alias("part"), one.alias("x"))
            .withColumns({k: F.expr(f"{k}(x) over (partition by gram, part)") for k in ("min", "max")}))
    shared = materialize(ends.where(spread | (F.col("min.id") != F.col("max.id"))).select("gram", "x", F.col("max").alias("hottest")), "shared-shingles")
    over_parts = shared.where(spread).groupBy("gram").agg(F.max("hottest").alias("over_parts"))
    met = shared.join(over_parts, "gram", "left").select("x", F.coalesce("over_parts", "hottest").alias("hottest"))
    by_id = lambda c: F.struct(F.col(f"{c}.id"), F.col(f"{c}.spot"))
    lower, higher = (lambda x, y: F.least(by_id(x), by_id(y))), (lambda x, y: F.greatest(by_id(x), by_id(y)))
    ordered = lambda df, x, y: df.where(F.col(f"{x}.id") != F.col(f"{y}.id")).where(_may_link(x, y)).select(
        *[c(x, y)["id"].alias(k) for k, c in (("a", lower), ("b", higher))],
        *[_size(c(x, y)["spot"]).alias(f"size_{k}") for k, c in (("a", lower), ("b", higher))])
    pairs = materialize(ordered(met, "x", "hottest").distinct(), "pairs")
    links = materialize(_linked(pairs, filled), "links")
    labels = connect(links)

    # 2. What shares a rare shingle and is not connected yet is compared in full. In each shingle's rows, those of the
    #    largest component meet only the others.
    rows = (shared.select("gram", "x").join(labels, F.col("x.id") == F.col("node"), "left")
            .select("gram", "x", F.coalesce("label", "x.id").alias("part")))
    rows = materialize(rows, "parts")
    main = (rows.groupBy("gram", "part").count().groupBy("gram")
            .agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    mixed = rows.join(main, "gram")
    others = mixed.where("part != main").select("gram", F.col("x").alias("y"), F.col("part").alias("other"))
    open_ = mixed.join(others, "gram").where("part != other and (part = main or x.id < y.id)")
    rest = materialize(ordered(open_, "x", "y").distinct().join(pairs, ["a", "b"], "left_anti"), "pairs")
    more = _linked(rest, filled)
    labels = connect(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more))

    # 3. Documents take the smallest doc_id of their component.
    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    member = first.join(labels, F.col("set_id") == F.col("node"), "left").select("set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    member = materialize(member, "members")
    named = member.join(member.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label").select("set_id", "component_id")
    return sets.select("doc_id", "set_id", "size").join(named, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return link_documents(read_table(spark, tables_dir, "documents"))

"""Exact n-gram Jaccard join through parity sketches, and the groups its links form.

Two sets with a given similarity differ in few elements for their size. Documents
are sorted into size bands, and within a band the hashed word n-grams of each are
dealt into more blocks than two similar sets can differ in. The hashes in a block
are XORed into a parity key. Blocks that hold no difference have equal keys, so two
similar sets always meet under some key (the pigeonhole principle). A longer parity
sketch, whose Hamming distance is never above the true difference, then sorts out
pairs that are too far apart. Large sets fill that sketch, so they have a second one
that grows with them. The sets themselves decide about the rest, and only their texts
are read again.

Documents with equal sets count as one. Only links between different groups are
looked for, so large groups of near copies don't cost a comparison for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.llm.packed import dealt, pack, unpack
from fleetcrm.llm.text import mix, pieces, utf8, word_hashes
from fleetcrm.operators.key_filter import with_possible
from fleetcrm.session import run_dir

#: Bits of the sketch that is compared as a whole, kept as longs.
SKETCH = 1024
#: Blocks with fewer elements are common to unrelated documents and only used where needed.
LIGHT = 3
#: Keys that a task sorts at a time before it passes them on.
AT_ONCE = 1 << 20
_LOW = np.uint64((1 << 48) - 1)


def sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text one after another, and where each text's begin. Fewer words make one n-gram."""
    hashes, before = word_hashes(data, offsets)
    count = np.diff(before)
    grams = np.where(count >= words, count - words + 1, (count > 0).astype(int))
    text = np.repeat(np.arange(len(count)), grams)
    at = np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams) + before[:-1][text]
    code = np.zeros(len(at), np.uint64)
    for i in range(words):
        inside = at + i < before[1:][text]
        code = np.where(inside, mix(code * np.uint64(3) + hashes[np.minimum(at + i, len(hashes) - 1)]), code) if len(at) else code
    all_ = np.unique(text.astype(np.uint64) << np.uint64(48) | (mix(code) & _LOW))
    return all_ & _LOW, np.searchsorted(all_, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(48))


def _each_sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The sets of some texts at a time: the first text, the one after the last, and what ``sets`` returns for them."""
    data, offsets = utf8(column)
    for a, b in pieces(offsets, 1 << 18):
        for a, b in ((i, min(i + 4096, b)) for i in range(a, b, 4096)):
            yield a, b, *sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)


class Bands:
    """Size bands and how many blocks each needs for a similarity of ``above`` / ``below``."""

    def __init__(self, above: int, below: int):
        self.above, self.below, edges = above, below, [1]
        while edges[-1] < 1 << 31:
            edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4))
        self.edges = np.array(edges)
        self.differ = (self.edges[1:] - 1) * (below - above) // above
        # With six elements or more in a block, light blocks are rare enough to be spared; with fewer, only empty ones are.
        full = above >= 6 * (below - above)
        self.light = LIGHT if full else 1
        self.blocks = self.differ + 1 + np.where(self.differ > 3, 2 + self.differ // (16 if full else 10), 0)

    def keys(self, elements: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parity keys of all blocks, and the set each belongs to."""
        sizes, out = np.diff(starts), []
        high = np.searchsorted(self.edges, sizes, "right") - 1
        low = np.searchsorted(self.edges, -(-sizes * self.above // self.below), "right") - 1
        for back in range(int((high - low).max(initial=-1)) + 1):
            rows = np.flatnonzero((high - back >= low) & (sizes > 0))
            band = high[rows] - back
            blocks = self.blocks[band]
            base = np.cumsum(blocks) - blocks
            own = np.repeat(np.arange(len(rows)), sizes[rows])
            at = np.arange(len(own)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows]) + starts[:-1][rows][own]
            x = mix(elements[at] + (band[own].astype(np.uint64) << np.uint64(50)))
            block = base[own] + (x % blocks[own].astype(np.uint64)).astype(np.int64)
            count = np.bincount(block, minlength=int(blocks.sum()))
            parity = np.zeros(len(count), np.uint64)
            filled = np.flatnonzero(count)
            if len(filled):
                order = np.argsort(block, kind="stable")
                parity[filled] = np.bitwise_xor.reduceat(mix(x[order]), (np.cumsum(count) - count)[filled])
            row = np.repeat(np.arange(len(rows)), blocks)
            label = (band[row].astype(np.uint64) << np.uint64(40)) + (np.arange(len(row)) - base[row]).astype(np.uint64)
            light = count < self.light
            # So many blocks hold no difference; if all of them may be light, the light ones count too.
            short = np.bincount(row, light, len(rows)) >= blocks - self.differ[band]
            use = ~light | short[row]
            out.append((mix(parity + mix(label + np.uint64(1)))[use], rows[row[use]]))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _sketches(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    own = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bits = np.bincount(own * SKETCH + (mix(elements + np.uint64(7)) % np.uint64(SKETCH)).astype(np.int64), minlength=(len(starts) - 1) * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH // 64)


def _outline(elements: np.ndarray) -> bytes | None:
    """The sketch of a set that is larger than ``SKETCH``, with a bit or more for each element; None for others."""
    if len(elements) <= SKETCH:
        return None
    bits = 1 << (len(elements) - 1).bit_length()
    return np.packbits(np.bincount((mix(elements + np.uint64(9)) % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _apart(x: bytes, y: bytes) -> int:
    """The Hamming distance of two outlines; the longer one is folded to the length of the other."""
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.unpackbits(a ^ b).sum())


def _signatures(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements + np.uint64(3)), dtype=np.uint64)])
    return mix((sums[starts[1:]] - sums[starts[:-1]]) ^ np.diff(starts).astype(np.uint64)).view(np.int64)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(v, label) for every end of the links (a, b): the smallest end that can be reached.

    Each round takes over the smallest label around and then that label's own label,
    so long chains take few rounds.
    """
    both = _stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = _stored(both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("label")).select("v", F.least("v", "label").alias("label")), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["v"]).groupBy(F.col("a").alias("_a")).agg(F.min("label").alias("_near"))
        near = labels.join(around, F.col("v") == F.col("_a")).select("v", F.col("label").alias("old"), F.least("label", "_near").alias("label"))
        jump = labels.select(F.col("v").alias("_v"), F.col("label").alias("_next"))
        new = _stored(near.join(jump, F.col("label") == F.col("_v"), "left").select("v", "old", F.least("label", "_next").alias("label")), "labels")
        if not new.where("label <> old").head(1):
            return new.select("v", "label")
        labels = new.select("v", "label")


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: tuple[int, int] = (80, 100), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its key, ``n_shingles`` and ``component_id``, the smallest key its links lead to.

    Documents link when ``similarity[1]`` times the shared n-grams reach ``similarity[0]``
    times all n-grams of both. Words are compared with A-Z lower-cased. Texts with fewer
    words are one n-gram; NULL texts and texts without words link with nothing. Repeated rows
    stay; rows without a key count as the smallest. Other columns are left out.
    """
    spark = docs.sparkSession
    above, below = similarity
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bands = Bands(above, below)
    missing = -(1 << 63)
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(missing)).alias("doc"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, elements, starts in _each_sets(batch.column(1), words):
                sketch = pa.ListArray.from_arrays(np.arange(b - a + 1, dtype=np.int32) * (SKETCH // 64), pa.array(_sketches(elements, starts).ravel()))
                outline = pa.array([_outline(elements[i:j]) for i, j in zip(starts[:-1], starts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(np.diff(starts), pa.int64()), pa.array(_signatures(elements, starts)), sketch, outline],
                                                 ["doc", "n", "v", "sketch", "outline"])

    def packed(met: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, v = map(np.concatenate, zip(*met))
        met.clear()
        order = np.argsort(v, kind="stable")
        keys, v = keys[order], v[order]
        part, data = zip(*dealt((keys % np.uint64(parts)).astype(np.int32), [(keys >> np.uint64(32)).astype(np.uint32), v])) if len(keys) else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(data, pa.binary())], ["part", "data"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met, open_ = [], 0
            for _, _, elements, starts in _each_sets(batch.column(0), words):
                v = _signatures(elements, starts)
                _, first = np.unique(v, return_index=True)
                keys, own = bands.keys(elements, starts)
                once = np.isin(own, first)
                met.append((keys[once], v[own[once]]))
                open_ += len(met[-1][0])
                if open_ >= AT_ONCE:
                    yield packed(met)
                    open_ = 0
            if met:
                yield packed(met)

    def meet(table: pa.Table) -> pa.Table:
        """The keys that different sets share, with each set and the smallest one."""
        keys, v = unpack(table["data"].to_pylist(), ("u4", "i8"))
        order = np.lexsort((v, keys))
        keys, v = keys[order], v[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (v[1:] != v[:-1])]) if len(keys) else np.zeros(0, bool)
        keys, v = keys[new], v[new]
        _, first, group, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        shared = times[group] > 1
        number = keys[shared].astype(np.int64) * parts + table["part"][0].as_py()
        return pa.table({"key": number, "centre": v[first][group][shared], "v": v[shared]})

    # Only keys are dealt out. Documents stay where they are read, since all copies of a text would meet in one task.
    info = _stored(texts.mapInArrow(describe, "doc long, n long, v long, sketch array<long>, outline binary"), "sets")
    members = _stored(texts.select("text").mapInArrow(deal, "part int, data binary").groupBy("part").applyInArrow(meet, "key long, centre long, v long"), "members")
    # One document stands for all with an equal set.
    one = _stored(info.where("n > 0").groupBy("v").agg(F.min("doc").alias("doc"), F.max("n").alias("n"), F.max("sketch").alias("sketch"), F.max("outline").alias("outline"))
                  .join(members.select("v").distinct(), "v"), "representatives")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, _, elements, starts in _each_sets(batch.column(1), words):
                out += [(v, pack([np.diff(elements[i:j], prepend=np.uint64(0))])) for v, i, j in zip(_signatures(elements, starts), starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary())], ["_v", "content"])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, x, y = (batch.column(i).to_pylist() for i in range(5))
            kept = [i for i in range(len(a)) if x[i] is None or y[i] is None or _apart(x[i], y[i]) * (below + above) <= n[i] * (below - above)]
            yield pa.RecordBatch.from_arrays([pa.array([c[i] for i in kept], pa.int64()) for c in (a, b)], ["a", "b"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (unpack([z.as_py()], ("u8",))[0].cumsum(dtype=np.uint64) for z in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(below * shared >= above * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(kept, pa.bool_())) for i in (0, 1)], ["a", "b"])

    def side(name: str) -> DataFrame:
        return one.select(F.col("v").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))

    def near() -> Column:
        """Whether sizes and sketches allow the similarity."""
        apart = sum((F.bit_count(F.get("s_a", F.lit(i)).bitwiseXOR(F.get("s_b", F.lit(i)))) for i in range(SKETCH // 64)), F.lit(0))
        return apart * (below + above) <= (F.col("n_a") + F.col("n_b")) * (below - above)

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (one.select(F.col("v").alias(x), F.col("n").alias(f"n_{x}"), F.col("outline").alias(f"o_{x}")) for x in "ab")
        outlined = pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "o_a", "o_b")
        likely = _stored(outlined.mapInArrow(close, "a long, b long"), "pairs")
        ends = likely.select(F.explode(F.array("a", "b")).alias("v")).distinct()
        wanted = _stored(one.join(ends, "v").select("doc").distinct(), "wanted")
        read = with_possible(texts, wanted, ["doc"], "_possible").where("_possible").join(wanted, "doc").select("doc", "text")
        content = _stored(read.mapInArrow(contents, "_v long, content binary").dropDuplicates(["_v"]), "contents")
        a, b = (content.select(F.col("_v").alias(x), F.col("content").alias(f"c_{x}")) for x in "ab")
        return likely.join(a, "a").join(b, "b").select("a", "b", "c_a", "c_b").mapInArrow(similar, "a long, b long")

    stars = members.where("v <> centre").select(F.col("centre").alias("a"), F.col("v").alias("b")).distinct()
    links = _stored(verified(stars.join(side("a"), "a").join(side("b"), "b").where(near())), "links")
    labels = components(links)

    # All pairs that share a key but are in different groups so far.
    grouped = members.select("key", "v").join(labels, "v", "left").select("key", "v", F.coalesce("label", "v").alias("label"))
    open_keys = grouped.groupBy("key").agg(F.min("label").alias("_x"), F.max("label").alias("_y")).where("_x <> _y").select("key")
    open_members = _stored(grouped.join(open_keys, "key"), "open")
    a = open_members.select("key", F.col("v").alias("a"), F.col("label").alias("l_a")).join(side("a"), "a")
    b = open_members.select("key", F.col("v").alias("b"), F.col("label").alias("l_b")).join(side("b"), "b")
    rest = a.join(b, (a["key"] == b["key"]) & (F.col("l_a") < F.col("l_b")) & near()).select("a", "b").distinct()
    more = _stored(verified(rest), "links")
    if more.head(1):
        labels = components(links.union(more))

    placed = info.join(labels, "v", "left").select("doc", "n", F.when(F.col("n") > 0, F.coalesce("label", "v")).alias("_group"))
    smallest = placed.where("_group is not null").groupBy("_group").agg(F.min("doc").alias("_first"))
    found = placed.join(smallest, "_group", "left").withColumn("_first", F.coalesce("_first", "doc"))
    return found.select(F.nullif("doc", F.lit(missing)).alias(key), F.col("n").alias("n_shingles"), F.nullif("_first", F.lit(missing)).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, similarity=(90, 100))

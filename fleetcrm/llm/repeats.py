"""Removes byte strings that repeat anywhere in a corpus, by distributed prefix doubling.

As in the building of a suffix array, positions are ranked by ever longer strings,
and only positions whose string is not unique yet go on to the next length. Three
things keep that affordable for a whole corpus:

* The first ranking, by 32 bytes, looks at one position for each 34 bytes or so: of
  all places where a string of the full length could be told by a short one, the one
  with the smallest hash. Equal strings choose equal places.
* The second ranking doubles the strings to both sides, to all bytes that the full
  strings around the place cover. Later copies of such a whole stretch are settled.
* Only the first copies, and places where copies begin to differ, are ranked by all
  full-length strings one by one.

A longer string's rank is made from the pair of ranks at its place and at an offset,
never from its bytes. Ranks are 64-bit hashes, so a pair's new rank is known where
the pair is, and equal strings meet without a global order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from fleetcrm.llm.packed import dealt, unpack
from fleetcrm.llm.text import Prefix, mix, pieces, utf8
from fleetcrm.session import run_dir

#: Bytes of the first ranking.
SHORT = 32
#: Strings that a task sorts at a time before it passes them on.
AT_ONCE = 1 << 20
_STRETCHES = ("u4", "u8", "i8", "u4", "u4", "u4")   # rank, longer rank, document, its tie-breaker, start, further starts
_SPANS = ("i8", "u4", "u4", "u4")                   # document, its tie-breaker, start, end
_STRINGS = ("u8", "i8", "u4", "u4")                 # rank, document, its tie-breaker, start
_PACKED = "part int, kind int, data binary"


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:len(x) - (width - size)], x[width - size:]) if size < width else x


def doubled(short: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` bytes at some places, each from the pair of ranks of its first and last part."""
    if length == SHORT:
        return short[at]
    size = SHORT
    while 2 * size < length:
        size *= 2
    return mix(doubled(short, at, size) * np.uint64(3) + doubled(short, at + (length - size), size))


def short_ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the first ``SHORT`` bytes at each place."""
    places = np.arange(len(data) - SHORT + 1)
    return Prefix(data).of(places, places + SHORT)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For every chosen place: its short rank, its longer rank, its text, the first full string's start there and how many follow."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, k) for k in ("u8", "u8", "i8", "i8", "i8"))
    short = short_ranks(data)
    low = np.uint64(0xFFFFFFFF)
    chosen = (_smallest((short & ~low) | np.arange(len(short), dtype=np.uint64), length - SHORT + 1) & low).astype(np.int64)
    inside = np.ones(n + 1, bool)
    inside[n] = False
    for end in offsets[1:]:
        inside[max(end - length + 1, 0):end] = False
    change = np.ones(n + 1, bool)
    change[1:n] = chosen[1:] != chosen[:-1]
    begins = inside & change
    begins[1:] |= inside[1:] & ~inside[:-1]
    start = np.flatnonzero(begins)
    last = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:]))
    place = chosen[start]
    shape = ((place - start) << 32 | (last - start)).astype(np.uint64)
    # The strings at both ends of a stretch overlap, so together they are the whole stretch.
    longer = mix(doubled(short, start, length) * np.uint64(3) + doubled(short, last, length))
    return mix(short[place]), mix(longer ^ mix(shape + np.uint64(1))), np.searchsorted(offsets, start, "right") - 1, start, last - start


def _ties(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Tells texts of one key apart."""
    return (Prefix(data).of(offsets[:-1], offsets[1:]) >> np.uint64(32)).astype(np.uint32)


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    part, kind, data = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(kind, pa.int32()), pa.array(data, pa.binary())], ["part", "kind", "data"])


def _firsts(rank: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers by rank and then by the other columns, without rows equal in all of them; and which are their rank's first."""
    by = np.lexsort((*order[::-1], rank))
    columns = [c[by] for c in (rank, *order)]
    differs = [np.concatenate([[True], c[1:] != c[:-1]]) for c in columns] if len(by) else [np.zeros(0, bool)] * len(columns)
    once = np.logical_or.reduce(differs)
    return by[once], differs[0][once]


def _runs(doc: np.ndarray, tie: np.ndarray, start: np.ndarray, length: int) -> list[np.ndarray]:
    """The spans that strings of ``length`` bytes cover, those that touch made one."""
    order = np.lexsort((start, tie, doc))
    doc, tie, start = doc[order], tie[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1]) | (start[1:] - start[:-1] > length)
    last = np.append(new[1:], True) if len(doc) else new
    return [doc[new], tie[new], start[new], start[last] + np.uint32(length)]


def _bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes each byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller integer key, or further up in the same
    document; strings are judged on the input and never cross documents. Adds
    ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    removed bytes). NULL and short texts stay whole. A NULL key comes before all
    others; different texts of one key are ordered by a hash, equal ones lose all
    but one copy. Other columns stay, those named like the new ones are replaced.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def first_ranking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            docs_here, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for a, b in pieces(offsets, 1 << 18):
                at = offsets[a:b + 1] - offsets[a]
                here = data[offsets[a]:offsets[b]]
                rank, longer, row, start, more = stretches(here, at, length)
                found.append((rank, longer, docs_here[a:b][row], _ties(here, at)[row], (start - at[row]).astype(np.uint32), more.astype(np.uint32)))
            if not found:
                continue
            rank, longer, doc, tie, start, more = map(np.concatenate, zip(*found))
            # Copies within a batch are settled here, so a stretch that is everywhere arrives once from each batch.
            rows, first = _firsts(longer, doc, tie, start)
            again, rows = rows[~first], rows[first]
            out = [(p, 0, x) for p, x in dealt(rank[rows] % np.uint64(parts), [(rank[rows] >> np.uint64(32)).astype(np.uint32), longer[rows], doc[rows], tie[rows], start[rows], more[rows]])]
            spans = [doc[again], tie[again], start[again], start[again] + more[again] + np.uint32(length)]
            yield _batch(out + [(p, 1, x) for p, x in dealt(_bucket(spans[0], parts), spans)])

    def second_ranking(table: pa.Table) -> pa.Table:
        kinds, values = table["kind"].to_pylist(), table["data"].to_pylist()
        rank, longer, doc, tie, start, more = unpack((v for k, v in zip(kinds, values) if k == 0), _STRETCHES)
        rows, first = _firsts(longer, doc, tie, start)
        again, rows = rows[~first], rows[first]
        end = start + more + np.uint32(length)
        _, which, times = np.unique(rank[rows], return_inverse=True, return_counts=True)
        rows = rows[times[which] > 1]
        out = [(p, k, x) for k, r in ((1, again), (2, rows)) for p, x in dealt(_bucket(doc[r], parts), [doc[r], tie[r], start[r], end[r]])]
        settled = unpack((v for k, v in zip(kinds, values) if k == 1), _SPANS)
        out += [(p, 1, x) for p, x in dealt(_bucket(settled[0], parts), settled)]
        return pa.Table.from_batches([_batch(out)])

    def all_strings(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        doc, tie, start, end = unpack(wanted["data"].to_pylist(), _SPANS)
        if not len(doc):
            return pa.Table.from_batches([_batch([])])
        order = np.lexsort((start, tie, doc))
        doc, tie, start, end = doc[order], tie[order], start[order], end[order]
        out, found, open_, seen = [], [], 0, set()

        def settle() -> None:
            """Copies that are here together are settled, so a string that is everywhere leaves once for many texts."""
            columns = [np.concatenate(c) for c in zip(*found)]
            found.clear()
            rows, first = _firsts(*columns)
            # In the order of the texts, places are close to the one before and pack well.
            again, rows = rows[~first], np.sort(rows[first])
            spans = _runs(*(c[again] for c in columns[1:]), length)
            out.extend((p, 0, x) for p, x in dealt(columns[0][rows] % np.uint64(parts), [c[rows] for c in columns]))
            out.extend((p, 1, x) for p, x in dealt(_bucket(spans[0], parts), spans))

        for own, value in zip(texts["_doc"].to_pylist(), texts[text]):
            a, b = np.searchsorted(doc, own), np.searchsorted(doc, own, "right")
            if a == b:
                continue
            data, offsets = utf8(pa.array([value.as_py()], pa.string()))
            own_tie = _ties(data, offsets)[0]
            here = np.flatnonzero(tie[a:b] == own_tie) + a
            if len(here) and (own, own_tie) not in seen:
                seen.add((own, own_tie))
                sizes = end[here].astype(np.int64) - start[here] - length + 1
                at = np.repeat(start[here].astype(np.int64) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found.append((doubled(short_ranks(data), at, length), np.full(len(at), own, np.int64), np.full(len(at), own_tie), at.astype(np.uint32)))
                open_ += len(at)
                if open_ >= AT_ONCE:
                    settle()
                    open_ = 0
        if found:
            settle()
        return pa.Table.from_batches([_batch(out)])

    def last_ranking(table: pa.Table) -> pa.Table:
        settled = pc.equal(table["kind"], 1)
        rank, doc, tie, start = unpack(table.filter(pc.invert(settled))["data"].to_pylist(), _STRINGS)
        rows, first = _firsts(rank, doc, tie, start)
        again = rows[~first]
        spans = _runs(doc[again], tie[again], start[again], length)
        return pa.concat_tables([table.filter(settled), pa.Table.from_batches([_batch([(p, 1, x) for p, x in dealt(_bucket(spans[0], parts), spans)])])])

    added = [StructField("kept", BinaryType()), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]
    fields = [f for f in docs.schema.fields if f.name not in {f.name for f in added}]

    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        doc, tie, start, end = unpack(spans["data"].to_pylist(), _SPANS)
        order = np.lexsort((start, tie, doc))
        doc, tie, start, end = doc[order], tie[order], start[order], end[order]
        out, seen = [], set()
        for own, value in zip(texts["_doc"].to_pylist(), texts[text]):
            data, offsets = utf8(pa.array([value.as_py()], pa.string()))
            a, b = np.searchsorted(doc, own), np.searchsorted(doc, own, "right")
            own_tie = _ties(data, offsets)[0]
            here = np.flatnonzero(tie[a:b] == own_tie) + a
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, start[here], 1)
            np.add.at(depth, end[here], -1)
            gone = depth.cumsum()[:-1] > 0
            if (own, own_tie) in seen and len(data) >= length:
                gone[:] = True
            seen.add((own, own_tie))
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
        kept, *numbers = zip(*out) if out else [()] * 4
        return pa.Table.from_arrays([*(texts[f.name] for f in fields), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                                    [*(f.name for f in fields), *(f.name for f in added)])

    number = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    ranked = docs.select(number.alias("_doc"), text).mapInArrow(first_ranking, _PACKED).groupBy("part").applyInArrow(second_ranking, _PACKED)
    path = run_dir(spark, "repeats")
    ranked.write.parquet(path)
    ranked = spark.read.parquet(path)

    @F.pandas_udf("int")
    def bucket(doc):
        import pandas as pd

        return pd.Series(_bucket(doc.to_numpy(), parts))

    texts = docs.withColumn("_doc", number).withColumn("_part", bucket("_doc"))
    strings = texts.groupBy("_part").cogroup(ranked.where("kind = 2").groupBy("part")).applyInArrow(all_strings, _PACKED)
    last = strings.groupBy("part").applyInArrow(last_ranking, _PACKED)
    spans = ranked.where("kind = 1").unionByName(last)
    return texts.groupBy("_part").cogroup(spans.groupBy("part")).applyInArrow(cut, StructType([*fields, *added]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def as_text(kept: Column) -> Column:
    """Kept bytes as a string, without the remains of characters that a cut has split.

    Such remains turn into U+FFFD, so those that the text itself has are written in another way meanwhile.
    """
    swaps = [("\0", "\0a"), ("\ufffd", "\0b")]
    text = kept.cast("string")
    for plain, other in swaps:
        text = F.replace(text, F.lit(plain), F.lit(other))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for plain, other in reversed(swaps):
        text = F.replace(text, F.lit(other), F.lit(plain))
    return text

"""An interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped by its workers.

Words are counted first. Their sorted hashes are the vocabulary, and a word's place in
it is its number. Then pairs of word numbers are counted. Every table is a set of
arrays sorted by hash and cut into ranges, one file for each range in the shared
folder. Workers map the files into memory and read only the pages they search, so the
model may be larger than memory.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from fleetcrm.llm.packed import dealt, unpack
from fleetcrm.llm.text import held_out, mix, pieces, utf8, with_columns, word_hashes
from fleetcrm.session import run_dir

END = np.uint64(0xE1D0F7E87)
_PACKED = "part int, data binary"
_VOCABULARY = [("hash", "u8"), ("count", "i8")]
_PAIRS = [("hash", "u8"), ("count", "u8")]
#: Of a word as context: all its followers, the different ones, those seen 1 to 4 times; and its different predecessors.
_CONTEXT = [("total", "i8"), ("kinds", "u4"), *((f"n{i}", "u4") for i in range(1, 5)), ("before", "u4")]


def write_arrays(folder: str, name: str, part: int, columns: list[np.ndarray]) -> None:
    """Writes one range of a table. A repeated task replaces the file by an equal one."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/{name}-{part}.{os.getpid()}.draft"
    with store.open_output_stream(draft) as out:
        for column in columns:
            out.write(np.ascontiguousarray(column).tobytes())
    store.move(draft, f"{path}/{name}-{part}")


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str, part: int, kinds: tuple[tuple[str, str], ...]) -> dict[str, np.ndarray]:
    """The columns of one range, mapped into memory; a missing file is an empty range."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}-{part}")
    info = store.get_file_info(path)
    if not info.size:
        return {column: np.zeros(0, kind) for column, kind in kinds}
    if isinstance(store, fs.LocalFileSystem):
        raw = np.memmap(path, np.uint8, "r")
    else:
        # The copy has no name any more once it is mapped, so it goes with the worker.
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            raw = np.memmap(copy, np.uint8, "r")
    n, at, out = len(raw) // sum(np.dtype(k).itemsize for _, k in kinds), 0, {}
    for column, kind in kinds:
        out[column] = raw[at:at + n * np.dtype(kind).itemsize].view(kind)
        at += n * np.dtype(kind).itemsize
    return out


def _range(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges a hash is in."""
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _each_part(part: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(part[a]), slice(a, b)


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays are, and the sums over all of them."""

    folder: str
    parts: int
    starts: tuple[int, ...]     # words before each range of the vocabulary
    tokens: int
    words: int
    discounts: tuple[float, ...] = ()
    lower: tuple[float, ...] = ()
    pairs: int = 0

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (from 1; 0 if unknown) and count of words, given by sorted hashes."""
        number, count = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        for part, here in _each_part(_range(hashes, self.parts)):
            known = mapped(self.folder, "words", part, tuple(_VOCABULARY))
            at = np.searchsorted(known["hash"], hashes[here])
            inside = np.minimum(at, max(len(known["hash"]) - 1, 0))
            found = (known["hash"][inside] == hashes[here]) if len(known["hash"]) else np.zeros(len(at), bool)
            number[here] = np.where(found, at + 1 + self.starts[part], 0)
            count[here] = np.where(found, known["count"][inside], 0) if len(known["hash"]) else 0
        return number, count

    @property
    def step(self) -> int:
        return -(-(self.words + 1) // self.parts)

    def contexts(self, numbers: np.ndarray) -> dict[str, np.ndarray]:
        """The context columns of words, given by sorted numbers."""
        out = {column: np.zeros(len(numbers), np.int64) for column, _ in _CONTEXT}
        for part, here in _each_part(numbers // self.step):
            known = mapped(self.folder, "contexts", part, tuple(_CONTEXT))
            for column in out:
                if len(known[column]):
                    out[column][here] = known[column][numbers[here] - part * self.step]
        return out

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """How often pairs of numbers were seen."""
        hashes = mix(keys)
        order = np.argsort(hashes)
        hashes, count = hashes[order], np.zeros(len(keys), np.int64)
        for part, here in _each_part(_range(hashes, self.parts)):
            known = mapped(self.folder, "pairs", part, tuple(_PAIRS))
            if len(known["hash"]):
                at = np.minimum(np.searchsorted(known["hash"], hashes[here]), len(known["hash"]) - 1)
                count[order[here]] = np.where(known["hash"][at] == hashes[here], known["count"][at], 0)
        return count


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text's followed by one end; and where each text's begin."""
    words, before = word_hashes(data, offsets)
    starts = before + np.arange(len(before))
    out = np.full(starts[-1], END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(before) - 1), np.diff(before))] = words
    return out, starts


def _chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = utf8(column)
    for a, b in pieces(offsets, 1 << 22):
        yield token_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def _pair_keys(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token's number behind that of the token before; a text's first token follows number 0."""
    last = np.concatenate([[0], numbers[:-1]]).astype(np.uint64)
    last[starts[:-1]] = 0
    return last << np.uint64(32) | numbers.astype(np.uint64)


def _summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(c[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64) for c in columns)


def _rows(items: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in items], pa.int32()), pa.array([x[1] for x in items], pa.binary())], ["part", "data"])


def _discounts(n: list[int]) -> tuple[float, ...]:
    """What is taken off counts of 1, 2 and more, from how many things were seen 1 to 4 times."""
    share = n[0] / max(n[0] + 2 * n[1], 1)
    return tuple(min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.05), k - 0.05) if n[k - 1] and n[k] else 0.5 for k in (1, 2, 3))


def train(docs: DataFrame, text: str = "text") -> NgramModel:
    """Counts all words and neighbouring pairs of the texts. NULL counts as an empty text, which has only its end."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_dir(spark, "ngrams")
    texts = docs.select(F.col(text).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.unique(tokens, return_counts=True) for tokens, _ in _chunks(batch.column(0))]
            if seen:
                words, count = _summed(*map(np.concatenate, zip(*seen)))
                yield _rows(list(dealt(_range(words, parts), [words, count])))

    def keep_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        words, count = _summed(*unpack(table["data"].to_pylist(), ("u8", "i8")))
        write_arrays(folder, "words", part, [words, count])
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(words)], "tokens": [int(count.sum())]})

    sizes = {r[0]: r for r in texts.mapInArrow(count_words, _PACKED).groupBy("part").applyInArrow(keep_words, "part int, words long, tokens long").collect()}
    each = [sizes[p][1] if p in sizes else 0 for p in range(parts)]
    model = NgramModel(folder, parts, tuple(int(x) for x in np.cumsum([0, *each[:-1]])), sum(r[2] for r in sizes.values()), sum(each))
    step, kinds = model.step, [k for _, k in _CONTEXT]

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for tokens, starts in _chunks(batch.column(0)):
                different, which = np.unique(tokens, return_inverse=True)
                seen.append(np.unique(_pair_keys(model.numbers(different)[0][which], starts), return_counts=True))
            if seen:
                keys, count = _summed(*map(np.concatenate, zip(*seen)))
                yield _rows(list(dealt(_range(mix(keys), parts), [keys, count.astype(np.uint32)])))

    def keep_pairs(table: pa.Table) -> pa.Table:
        keys, count = _summed(*unpack(table["data"].to_pylist(), ("u8", "u4")))
        hashes = mix(keys)
        order = np.argsort(hashes)
        write_arrays(folder, "pairs", table["part"][0].as_py(), [hashes[order], count[order].astype(np.uint64)])
        first, total, different, *times = _summed(keys >> np.uint64(32), count, np.ones(len(keys)), *(count == i for i in range(1, 5)))
        second, before = _summed(keys & np.uint64(0xFFFFFFFF), np.ones(len(keys)))
        none = np.zeros(len(second), np.int64)
        numbers = np.concatenate([first, second]).astype(np.int64)
        columns = [np.concatenate(x) for x in ((total, none), (different, none), *((t, none) for t in times), (np.zeros(len(first), np.int64), before))]
        return pa.Table.from_batches([_rows(list(dealt(numbers // step, [numbers.astype(np.uint32), *(c.astype(k) for c, k in zip(columns, kinds))])))])

    def keep_contexts(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        numbers, *columns = _summed(*unpack(table["data"].to_pylist(), ("u4", *kinds)))
        dense = [np.zeros(step, k) for k in kinds]
        for out, column in zip(dense, columns):
            out[numbers.astype(np.int64) - part * step] = column
        write_arrays(folder, "contexts", part, dense)
        before = dense[-1]
        sums = [int(c.sum()) for c in columns[2:6]] + [int((before == i).sum()) for i in range(1, 5)] + [int(before.sum())]
        return pa.table({"sums": pa.array([sums], pa.list_(pa.int64()))})

    counted = texts.mapInArrow(count_pairs, _PACKED).groupBy("part").applyInArrow(keep_pairs, _PACKED)
    sums = counted.groupBy("part").applyInArrow(keep_contexts, "sums array<long>").collect()
    n = [sum(r[0][i] for r in sums) for i in range(9)]
    return NgramModel(folder, parts, model.starts, model.tokens, model.words, _discounts(n[:4]), _discounts(n[4:8]), n[8])


def _less(count: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return count - np.array([0.0, *discounts])[np.minimum(count, 3)]


def log_probabilities(model: NgramModel, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each token's probability after the one before, and how often the token was seen in training.

    Pairs fall back on how many different words come before a word, and these on an
    equal share for every word of the vocabulary and one for all unknown words.
    """
    different, which = np.unique(tokens, return_inverse=True)
    numbers, count = model.numbers(different)
    if not model.words:
        return np.zeros(len(tokens)), count[which]
    # Unknown words read the row of number 0, the start of a text, which no word precedes.
    order = np.argsort(numbers, kind="stable")
    context = {name: column[np.argsort(order)] for name, column in model.contexts(numbers[order]).items()}
    begin = model.contexts(np.zeros(1, np.int64))
    seen = np.where(numbers > 0, context["before"], 0)
    # The mass that discounting frees is whatever the known words leave.
    lower = _less(seen, model.lower) / model.pairs
    free = _free(model)
    lower = lower + free / (model.words + 1)
    left = which.copy()
    left[1:] = which[:-1]
    left[0] = 0
    first = np.zeros(len(tokens), bool)
    first[starts[:-1]] = True
    d1, d2, d3 = model.discounts
    at = {name: np.where(first, begin[name][0], np.where(numbers[left] > 0, context[name][left], 0)) for name in ("total", "kinds", "n1", "n2")}
    keys = _pair_keys(numbers[which], starts)
    pairs, where = np.unique(keys, return_inverse=True)
    times = model.pair_counts(pairs)[where]
    times = np.where((numbers[which] > 0) & (first | (numbers[left] > 0)), times, 0)
    back = d1 * at["n1"] + d2 * at["n2"] + d3 * (at["kinds"] - at["n1"] - at["n2"])
    total = np.maximum(at["total"], 1)
    p = np.where(at["total"] > 0, (_less(times, model.discounts) + back * lower[which]) / total, lower[which])
    return np.log10(p), count[which]


@lru_cache(maxsize=8)
def _free(model: NgramModel) -> float:
    """The share of all pairs that the lower discounts set free."""
    freed = 0.0
    for part in range(model.parts):
        before = mapped(model.folder, "contexts", part, tuple(_CONTEXT))["before"]
        once, twice, any_ = int((before == 1).sum()), int((before == 2).sum()), int((before > 0).sum())
        freed += model.lower[0] * once + model.lower[1] * twice + model.lower[2] * (any_ - once - twice)
    return freed / max(model.pairs, 1)


def score(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """Adds n_tokens (words and one end), n_known, train_tokens, base_score and score to every row.

    ``score`` is the log10 probability of the whole text, so a text's perplexity is
    ``10 ** (-score / n_tokens)``; ``base_score`` is that of single words with one added
    to all counts. NULL counts as empty. Other columns stay, those named like the new ones are replaced.
    """
    fields = [*(StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")), *(StructField(n, DoubleType()) for n in ("base_score", "score"))]

    def start():
        def each(batch: pa.RecordBatch) -> list[pa.Array]:
            out = []
            for tokens, starts in _chunks(batch.column(text)):
                log_p, count = log_probabilities(model, tokens, starts)
                base = np.log10((count + 1) / (model.tokens + model.words + 1))
                out.append([np.diff(starts), *(np.add.reduceat(x, starts[:-1]) for x in ((count > 0).astype(np.int64), base, log_p))])
            n, known, base, full = map(np.concatenate, zip(*out)) if out else [np.zeros(0)] * 4
            return [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(np.full(len(n), model.tokens, np.int64)), pa.array(base), pa.array(full)]

        return each

    return with_columns(docs, fields, start)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of all documents, learned from six sevenths of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out(F.col("doc_id"), 7, 2))
    return score(docs, train(docs.where("not held_out"))).drop("text")

"""Aligns two tokenizations of the same texts and counts which tokens stand for the same bytes.

Where a token of both tokenizers ends at the same byte, a group of tokens ends. Groups are found by pointer jumping:
every token points to the overlapping token that reaches farthest right, and doubling these steps leads each one to the
last token of its group. This runs over all tokens of a batch of texts at once.

How many documents link two tokens is a count over the whole corpus. Tasks work on chunks of documents: each chunk asks
once for the pairs it holds, Spark sums and joins them, and the answers go back to the chunk. A pair that every document
has is therefore one row for each chunk, not one for each document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from fleetcrm.llm.byte_bpe import SPLIT_PATTERN
from fleetcrm.llm.merge_bpe import Decoder, Vocabulary, default_tokenizer, read_tokenizer
from fleetcrm.llm.packed import pack, unpack
from fleetcrm.llm.text import pieces, utf8
from fleetcrm.session import run_dir

#: A chunk is closed once it holds so many different pairs, summed over its documents.
CHUNK_PAIRS = 8_000_000

#: Texts are aligned together up to so many bytes; a longer one is aligned by itself.
PIECE_BYTES = 1 << 19

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>").fullmatch


class ByteTokenizer:
    """The first tokenizer: byte-level BPE. Added tokens are plain text."""

    def __init__(self, source: str):
        import tiktoken

        vocabulary = Vocabulary(source)
        self.tokens = vocabulary.bytes_of
        ranks = {self.tokens[i]: i for i in vocabulary.ids.values()}
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [self.encode(" " + text) for text in texts]


class PieceTokenizer:
    """The second tokenizer: a sentencepiece model, which writes spaces as U+2581 and puts one before the text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.tokens = [bytes.fromhex(m[1]) if (m := _BYTE_PIECE(name)) else name.replace("▁", " ").encode() for name in names]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of both rows, the number of the first row's token that ends its group.

    Both rows cover the same bytes; ``ends_*`` are their tokens' ends.
    """
    n = len(ends_a)
    reach_a = np.searchsorted(ends_b, ends_a)
    step = np.concatenate([np.where(ends_b[reach_a] > ends_a, n + reach_a, np.arange(n)), np.searchsorted(ends_a, ends_b)])
    while True:
        farther = step[step]
        if np.array_equal(farther, step):
            return step[:n], step[n:]
        step = farther


def _decoded(table: Decoder, ids: np.ndarray, most: int = 1 << 16) -> bytes:
    """The bytes of all ids, some at a time: the places to copy from take far more memory than the bytes."""
    return b"".join(table.decode(ids[at:at + most]) for at in range(0, len(ids), most))


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, tokenizer: str, model: bytes):
        self.sides = ByteTokenizer(tokenizer), PieceTokenizer(model)
        self.bytes = [Decoder(side.tokens) for side in self.sides]
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        self.width = max(len(t.tokens) for t in self.sides)
        self.numbers = Decoder([f"{i}{sign}".encode() for sign in ",|;" for i in range(self.width)])

    def _encoded(self, side: int, texts: list[str], raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, the number of ids of each text, and which texts their bytes give back."""
        found = self.sides[side](texts)
        count = np.array([len(ids) for ids in found])
        ids = np.array([i for one in found for i in one], np.int64)
        owner = np.repeat(np.arange(len(texts)), count)
        size = np.bincount(owner, self.sizes[side][ids], len(texts)).astype(np.int64)
        same = size == np.diff(starts)
        data = np.frombuffer(_decoded(self.bytes[side], ids[same[owner]]), np.uint8)
        wanted = np.repeat(same, np.diff(starts))
        wrong = np.repeat(np.arange(len(texts)), np.diff(starts))[wanted][data != raw[wanted]]
        same[wrong] = False
        return ids, count, same

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The measures and groups of each text, and its links: text, pair and how often, in order of text and pair.

        A pair is the first token's id times ``width`` plus the second's.
        """
        full = [i for i, text in enumerate(texts) if text]
        raws = [b" " + texts[i].encode() for i in full]
        starts = np.concatenate([[0], np.cumsum([len(r) for r in raws])]).astype(np.int64)
        raw = np.frombuffer(b"".join(raws), np.uint8)
        measures = [np.zeros(len(texts), np.int64) for _ in MEASURES]
        groups = [b""] * len(texts)
        none = np.zeros(0, np.int64)
        if not full:
            return measures, groups, none, none, none
        (a, count_a, same_a), (b, count_b, same_b) = (self._encoded(side, [texts[i] for i in full], raw, starts) for side in (0, 1))
        kept = np.flatnonzero(same_a & same_b)
        if not len(kept):
            return measures, groups, none, none, none
        keep = same_a & same_b
        a, b = a[np.repeat(keep, count_a)], b[np.repeat(keep, count_b)]
        count_a, count_b = count_a[keep], count_b[keep]
        at = np.array(full)[kept]
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        owner = np.repeat(np.arange(len(kept)), count_a)

        last_a, last_b = last_of_group(ends_a, ends_b)
        closes = last_a == np.arange(len(a))
        group = np.cumsum(closes) - 1
        group_a, group_b = group[last_a], group[last_b]

        first = np.searchsorted(ends_b, ends_a - self.sizes[0][a], "right")
        links = np.searchsorted(ends_b, ends_a) - first + 1
        inner = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        pair = np.repeat(a, links) * self.width + b[np.repeat(first, links) + inner]
        for column, value in zip(measures, (count_a, count_b, np.bincount(owner[closes], minlength=len(kept)), np.bincount(owner, links, len(kept)))):
            column[at] = value

        # Each group lists the first tokenizer's ids, then the second's: every id goes to its place with the sign after it.
        n = len(a) + len(b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        text = np.empty(n, np.int64)
        text[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a
        text[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b
        text[np.cumsum(in_a + in_b) - in_b - 1] += self.width
        text[np.cumsum(in_a + in_b) - 1] += 2 * self.width
        written = _decoded(self.numbers, text)
        widths = np.diff(self.numbers.starts)[text]
        cut = np.concatenate([[0], np.cumsum(widths)])[np.concatenate([[0], np.cumsum(count_a + count_b)])]
        for i, start, end in zip(at.tolist(), cut[:-1].tolist(), cut[1:].tolist()):
            groups[i] = written[start:end - 1]

        space = self.width * self.width
        found, times = np.unique(np.repeat(owner, links) * space + pair, return_counts=True)
        return measures, groups, at[found // space], found % space, times


@lru_cache(1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    """One aligner stays in each worker process."""
    return Aligner(tokenizer, model)


def _chunk_links(owners: list[np.ndarray], pairs: list[np.ndarray], times: list[np.ndarray], rows: int) -> tuple[bytes, bytes, bytes]:
    """A chunk's links packed: its distinct pairs with their numbers of documents; how many links each row has; and the
    links themselves, as steps between the numbers of the pairs."""
    distinct, number, documents = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    step = np.diff(number, prepend=0).astype("<i4")
    return (pack([distinct.astype("<i8"), documents.astype("<i4")]), pack([np.bincount(np.concatenate(owners), minlength=rows).astype("<i4")]),
            pack([step, np.concatenate(times).astype("<i4")]))


def _aligned_rows(docs: DataFrame, tokenizer: str, model: bytes, key: str, text: str) -> DataFrame:
    """One row for each document, and one for each chunk of documents with its links."""
    kept = docs.schema[key]
    schema = StructType([StructField("key", kept.dataType), StructField("chunk", LongType()), StructField("place", LongType()),
                         *(StructField(m, LongType()) for m in MEASURES), StructField("groups", StringType()),
                         *(StructField(name, BinaryType()) for name in ("pairs", "sizes", "links"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        made, shape = aligner(tokenizer, model), to_arrow_schema(schema)
        chunk, rows, held = TaskContext.get().partitionId() << 32, 0, []

        def close() -> pa.RecordBatch:
            packed = _chunk_links(*zip(*held), rows)
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip([None, chunk, *[None] * 6, *packed], shape)], schema=shape)

        for batch in batches:
            for first, last in pieces(utf8(batch.column(1))[1], PIECE_BYTES):
                part = batch.slice(first, last - first)
                measures, groups, owner, pair, times = made.align(part.column(1).to_pylist())
                n = part.num_rows
                values = [part.column(0).cast(shape[0].type), pa.array(np.full(n, chunk)), pa.array(np.arange(rows, rows + n)), *map(pa.array, measures),
                          pa.array(groups, pa.binary()).cast(pa.string()), *[pa.nulls(n, pa.binary())] * 3]
                yield pa.RecordBatch.from_arrays([v.cast(t.type) for v, t in zip(values, shape)], schema=shape)
                held.append(((owner + rows).astype(np.int32), pair, times.astype(np.int32)))
                rows += n
                if sum(len(h[1]) for h in held) >= CHUNK_PAIRS:
                    yield close()
                    chunk, rows, held = chunk + 1, 0, []
        if held:
            yield close()

    return docs.select(key, text).mapInArrow(run, schema)


def _asked(chunks: DataFrame) -> DataFrame:
    """The pairs each chunk holds, with its number of documents that link them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pair, documents = unpack([packed], ["<i8", "<i4"])
                for at in range(0, len(pair), 100_000):
                    some = pair[at:at + 100_000]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), chunk)), pa.array(some),
                                                      pa.array(documents[at:at + 100_000].astype(np.int64))], ["chunk", "pair", "documents"])

    return chunks.select("chunk", "pairs").mapInArrow(run, "chunk long, pair long, documents long")


def token_links(docs: DataFrame, tokenizer: str, model: bytes, key: str = "doc_id", text: str = "text",
                keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Aligns the tokens of every whole text and counts its links over the corpus. One row for each row of ``docs``.

    ``tokenizer`` is the content of a byte-level BPE file, ``model`` a sentencepiece model. Columns: ``key``; ``n_a`` and
    ``n_b``, the tokens of both; ``n_groups``; ``n_links``, pairs of tokens that share a byte; ``n_best``, those of them
    that no other partner of the first token's id beats in number of documents (ties count); ``count_sum``, the links'
    numbers of documents added up; ``groups``, what ``keep`` makes of the text ``a1,a2|b1;a3|b2,b3`` (ids of both in
    order), such as its digest.

    NULL and empty texts, and texts that one of the tokenizers doesn't give back byte for byte, have no tokens: zeros and
    empty groups. Keys may repeat or be NULL; each row counts as a document. Other columns are left out.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "token_links")
    _aligned_rows(docs, tokenizer, model, key, text).withColumn("groups", keep(F.col("groups"))).write.parquet(path)
    rows = spark.read.parquet(path)
    width = max(len(ByteTokenizer(tokenizer).tokens), len(PieceTokenizer(model).tokens))

    asked = _asked(rows.where("pairs is not null"))
    counts = asked.groupBy("pair").agg(F.sum("documents").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    answers = asked.drop("documents").join(counts.withColumn("best", F.col("count") == highest), "pair")
    kept = docs.schema[key].dataType
    schema = StructType([StructField(key, kept), *(StructField(m, LongType()) for m in (*MEASURES, "n_best", "count_sum")),
                         StructField("groups", rows.schema["groups"].dataType)])

    def answered(own: pa.Table, found: pa.Table) -> pa.Table:
        import pyarrow.compute as pc

        chunk = own.filter(pc.is_valid(own["pairs"]))
        own = own.filter(pc.is_valid(own["place"])).sort_by("place")
        best, total = np.zeros(own.num_rows, np.int64), np.zeros(own.num_rows, np.int64)
        if found.num_rows:
            order = np.argsort(found["pair"].to_numpy())
            count, is_best = found["count"].to_numpy()[order], found["best"].to_numpy()[order]
            size, = unpack(chunk["sizes"].to_pylist(), ["<i4"])
            step, times = unpack(chunk["links"].to_pylist(), ["<i4", "<i4"])
            number = np.cumsum(step)
            # Running totals of whole numbers stay exact, and documents without links get zero.
            ends = np.cumsum(size)
            for out, value in ((best, is_best[number] * times.astype(np.int64)), (total, count[number] * times)):
                sums = np.concatenate([[0], np.cumsum(value)])
                out[:] = sums[ends] - sums[ends - size]
        return pa.Table.from_arrays([own["key"], *(own[m] for m in MEASURES), pa.array(best), pa.array(total), own["groups"]], schema.names)

    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(answered, schema)


def default_model() -> str:
    """The sentencepiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_links(spark: SparkSession, folder: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Aligns two tokenizers over all documents: measures, corpus-wide link counts and a digest of the token groups."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with open(model or default_model(), "rb") as file:
        pieces_model = file.read()
    found = token_links(docs, read_tokenizer(tokenizer or default_tokenizer()), pieces_model,
                        keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.withColumnRenamed("groups", "groups_sha256")

"""Quality scores from compression against a dictionary of good and one of bad text.

Two zstandard dictionaries are built from labelled documents. A text that
resembles the good ones compresses better with the good dictionary, so the
difference of both compressed sizes, divided by the text's size, tells the classes
apart. A logistic curve fitted on labelled documents that neither dictionary
has seen turns the difference into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from fleetcrm.llm.text import held_out, with_columns

#: Texts are compressed in blocks of this size, so that the dictionaries count equally throughout a long text.
BLOCK = 2048
DICTIONARY = 112_640
LEVEL = 3


def _blocks(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[at:at + BLOCK] for at in range(0, len(raw), BLOCK)]


def dictionary(texts: list[str], size: int = DICTIONARY) -> bytes:
    """A dictionary for texts like these: trained by zstandard, or the texts themselves where there are too few."""
    samples = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(min(size, max(1024, sum(map(len, samples)) // 4)), samples, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size] or b"."


class Compressors:
    def __init__(self, good: bytes, bad: bytes):
        self.each = []
        for content in (good, bad):
            d = zstandard.ZstdCompressionDict(content)
            d.precompute_compress(level=LEVEL)
            self.each.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False))

    def difference(self, text: str) -> float:
        """How many bytes the good dictionary saves over the bad one, per byte of text; 0 for an empty text."""
        blocks = _blocks(text)
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.each)
        return (bad - good) / max(sum(map(len, blocks)), 1)


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -30, 30)))


def train(texts: list[str], labels: list[int]) -> QualityModel:
    """Dictionaries from two of three texts, the logistic curve from the rest. With one class only, its share decides."""
    y = np.array(labels, float)
    build = np.arange(len(texts)) % 3 != 0
    good, bad = (dictionary([t for t, use, v in zip(texts, build, labels) if use and v == k]) for k in (1, 0))
    model = QualityModel(good, bad, 0.0, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    rest = np.flatnonzero(~build)
    if len(set(y[rest])) < 2:
        return model
    compressors = Compressors(good, bad)
    x = np.array([compressors.difference(texts[i]) for i in rest])
    scale = max(x.std(), 1e-9)
    design, y, w = np.stack([x / scale, np.ones(len(x))], 1), y[rest], np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curvature = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        w -= np.linalg.solve(curvature, design.T @ (p - y) + 0.01 * w)
    return QualityModel(good, bad, float(w[0] / scale), float(w[1]))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 3000, label: str = "quality", key: str = "doc_id") -> QualityModel:
    """Trains on about ``sample`` usable labelled documents, half of each class where it has as many, picked by a hash of their key."""
    known = labels.where(usable & F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label")).distinct()
    counts = {r[0]: r[1] for r in known.groupBy("_label").count().collect()}
    part = F.pmod(F.xxhash64(F.lit("quality"), key), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("_label") == 1, sample / 2 / max(counts.get(1, 0), 1)).otherwise(sample / 2 / max(counts.get(0, 0), 1))
    # At most about ``sample`` keys, so they fit a broadcast whatever the tables' size.
    chosen = F.broadcast(known.where(part < share))
    rows = docs.join(chosen, key).where("text is not null").select(F.col(key).cast("string"), "text", "_label").collect()
    rows.sort(key=lambda r: (crc32(r[0].encode()), r[0], r[1], r[2]))
    return train([r[1] for r in rows], [r[2] for r in rows])


def score(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Adds the probability that each whole text is good. NULL and empty texts get the probability at difference 0.

    All other columns stay; one named ``to`` is replaced.
    """

    def start():
        compressors = Compressors(model.good, model.bad)
        return lambda batch: [pa.array(model.probability(np.array([compressors.difference(t.as_py() or "") for t in batch.column(text)])), pa.float64())]

    return with_columns(docs, [StructField(to, DoubleType())], start)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept_out = held_out(F.col("doc_id"), 3, 1)
    model = fit(docs, labels, ~kept_out)
    scored = score(docs.withColumn("held_out", kept_out), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

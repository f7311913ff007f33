"""Language identification: averaged hashed subword embeddings under a linear softmax.

Byte n-grams are hashed to buckets, each with a learned vector; a text is the
average of its vectors, and a softmax layer turns the average into language
probabilities. The model is trained by stochastic gradient descent in numpy on
a bounded sample. Its confidence is calibrated on documents kept out of the
training, and texts below the calibrated threshold are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from fleetcrm.llm.text import held_out, with_columns

BUCKETS = 1 << 13
GRAMS = (1, 2, 3, 4)
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def gram_counts(text: bytes, step: int = 1 << 20) -> tuple[np.ndarray, int]:
    """How often each bucket is hit by the text's byte n-grams (A-Z lower-cased), and the number of n-grams."""
    counts, total = np.zeros(BUCKETS, np.int64), 0
    for at in range(0, len(text), step):
        part = _LOWER[np.frombuffer(text, np.uint8, min(step + max(GRAMS) - 1, len(text) - at), at)]
        here = min(step, len(text) - at)
        code = np.zeros(len(part), np.uint32)
        for n in range(1, max(GRAMS) + 1):
            code = code[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
            if n in GRAMS and len(code):
                hit = (code[:here] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
                counts += np.bincount(hit, minlength=BUCKETS)
                total += len(hit)
    return counts, total


@dataclass
class LanguageModel:
    """``weights`` are the embeddings times the softmax layer, which gives the same averages in one product."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: bytes) -> np.ndarray:
        counts, total = gram_counts(text)
        return counts @ self.weights / max(total, 1) + self.bias

    def predict(self, text: str) -> tuple[str, float]:
        z = self.logits(text.encode()) / self.temperature
        p = np.exp(z - z.max())
        p /= p.sum()
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _parts(text: str, size: int = 240) -> list[bytes]:
    """A text and a few short passages spread over it, so that short texts are learned too."""
    raw = text.encode()
    return [raw, *(raw[at:at + size // 4] for at in range(0, len(raw), max(size, len(raw) // 4)))]


def train(texts: list[str], labels: list[str], width: int = 16, epochs: int = 4, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fits the model; every fifth text only calibrates it. Without texts it knows no language and rejects all."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1), threshold=2.0)
    draw = np.random.default_rng(seed)
    vectors, layer, bias = draw.normal(0, 0.1, (BUCKETS, width)), draw.normal(0, 0.1, (width, len(languages))), np.zeros(len(languages))
    rows = []
    for i, (text, label) in enumerate(zip(texts, labels)):
        if i % 5 or len(texts) < 10:
            for part in _parts(text):
                counts, total = gram_counts(part)
                at = np.flatnonzero(counts)
                if total:
                    rows.append((at, counts[at] / total, languages.index(label)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(rows)):
            at, share, label = rows[i]
            mean = share @ vectors[at]
            z = mean @ layer + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * error
            vectors[at] -= step * (share / share.max())[:, None] * back
    model = LanguageModel(languages, vectors @ layer, bias)
    return calibrate(model, texts[::5], labels[::5])


def calibrate(model: LanguageModel, texts: list[str], labels: list[str], wrongly_rejected: float = 0.001) -> LanguageModel:
    """Sets the temperature that makes the known labels likeliest, and the threshold that rejects few right answers."""
    if not texts:
        return model
    z = np.array([model.logits(t.encode()) for t in texts])
    y = np.array([model.languages.index(x) for x in labels])

    def log_p(t: float) -> np.ndarray:
        x = z / t
        return x - x.max(1, keepdims=True) - np.log(np.exp(x - x.max(1, keepdims=True)).sum(1, keepdims=True))

    model.temperature = float(min(np.geomspace(0.25, 16, 49), key=lambda t: -log_p(t)[np.arange(len(y)), y].mean()))
    p = np.exp(log_p(model.temperature))
    right = p.max(1)[p.argmax(1) == y]
    model.threshold = min(0.5, float(np.quantile(right, wrongly_rejected))) if len(right) else 0.0
    return model


def fit(docs: DataFrame, usable: Column, per_language: int = 600, text: str = "text", label: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Trains on about ``per_language`` usable documents of each language, picked by a hash of their key.

    The sample bounds what reaches the driver. Rows without text or label are
    never used.
    """
    known = docs.where(usable & F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not counts:
        return train([], [])
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    part = F.pmod(F.xxhash64(F.lit("language"), key), F.lit(1 << 20)) / float(1 << 20)
    rows = known.where(part < share[F.col(label)]).select(F.col(key).cast("string"), text, label).collect()
    rows.sort(key=lambda r: (r[0] or "", r[1], r[2]))
    return train([r[1] for r in rows], [r[2] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, reject: bool = True, text: str = "text", to: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds the predicted language of every whole text and its probability.

    Texts that are NULL or hold no letter get ``und`` and 0. With ``reject``,
    so do texts whose probability is under the calibrated threshold. All other
    columns stay; those named like the new ones are replaced.
    """
    letters = "_has_letters"
    marked = docs.withColumn(letters, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def start():
        def each(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [model.predict(t.as_py()) if ok.as_py() else (UNKNOWN, 0.0)
                     for t, ok in zip(batch.column(text), batch.column(letters))]
            if reject:
                found = [x if x[1] >= model.threshold else (UNKNOWN, 0.0) for x in found]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return each

    return with_columns(marked, [StructField(to, StringType()), StructField(score, DoubleType())], start).drop(letters)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    kept_out = held_out(F.col("doc_id"), 4, 2)
    model = fit(docs, ~kept_out)
    return identify(docs.select("doc_id", "text", kept_out.alias("held_out")), model, reject=False).drop("text")

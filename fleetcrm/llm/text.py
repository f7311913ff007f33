"""Text as numpy arrays inside Arrow batches: words, their hashes, byte-string hashes.

Words are runs of characters other than space and ``\\x09``-``\\x0D``. These
separators are single bytes in UTF-8, so words are found on the raw bytes.
Hashes are polynomial prefix sums modulo 2**64, which give the hash of any
substring in constant time, followed by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and where each value starts (one entry more than values). NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at.astype(np.int64) - int(at[0])


def pieces(offsets: np.ndarray, most_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Cuts a batch into runs of whole values of about ``most_bytes`` bytes (a longer value is a run of its own)."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


class Prefix:
    """Prefix sums over some bytes; ``of(start, end)`` hashes the substrings between arrays of positions."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = powers(len(self.sums), _INVERSE)
        return mix((self.sums[end] - self.sums[start]) * back[start])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each value how many words come before it (one entry more than values)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    inner = offsets[(offsets > 0)]
    after[inner - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word (A-Z lower-cased), and how many words come before each value."""
    starts, ends, before = word_spans(data, offsets)
    return Prefix(_LOWER[data] if lower else data).of(starts, ends), before


def with_columns(docs: DataFrame, fields: list[StructField],
                 compute: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """Adds columns that Python computes from whole Arrow batches.

    ``compute`` runs once in each task and returns the function from a batch to
    the new columns. A new column takes the place of one of the same name.
    """
    names = {f.name for f in fields}
    kept = [f for f in docs.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = compute()
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept), *each(batch)], [*(f.name for f in kept), *(f.name for f in fields)])

    return docs.mapInArrow(run, StructType([*kept, *fields]))


def held_out(key, buckets: int, bucket: int):
    """Whether crc32 of the key as text falls in one of ``buckets`` equal parts; a NULL key never does."""
    from pyspark.sql import functions as F

    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % buckets == bucket, F.lit(False))

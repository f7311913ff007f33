"""Columns of numbers packed into binary values, so that Spark shuffles a few large rows instead of many small ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Equally long columns as one compressed value. Bytes of equal weight lie together, which lets high bytes shrink."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(values: Iterable[bytes], kinds: Sequence[str]) -> list[np.ndarray]:
    """The columns of all values end to end; ``kinds`` are their numpy types."""
    sizes = [np.dtype(k).itemsize for k in kinds]
    parts: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for value in values:
        raw, at = np.frombuffer(zstandard.ZstdDecompressor().decompress(value), np.uint8), 0
        n = len(raw) // sum(sizes)
        for out, kind, size in zip(parts, kinds, sizes):
            out.append(np.ascontiguousarray(raw[at:at + n * size].reshape(size, n).T).view(kind).ravel())
            at += n * size
    return [np.concatenate(p) for p in parts]


def dealt(part: np.ndarray, columns: Sequence[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """The rows of each part, packed."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else np.zeros(1, int)
    for first, last in zip(edges[:-1], edges[1:]):
        yield int(part[first]), pack([c[order[first:last]] for c in columns])

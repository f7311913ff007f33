"""Small table-level operators shared by the jobs: latest row per key,
ordered slices, usage-log unions and page concatenation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], ts: str) -> DataFrame:
    """The row with the latest ``ts`` per key (NULL times sort last). An
    aggregate with a partial step, not a sort, so a hot key is reduced
    map-side."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(F.col(ts).isNotNull().alias("_has"), F.col(ts).alias("_ts"))
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordered).alias("_row")).select(*keys, "_row.*")


def slice_rows(df: DataFrame, order_by: Sequence[str], offset: int, n: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` in the given order. Each task
    keeps only its first ``offset + n`` rows before the final merge."""
    return df.orderBy(*order_by).offset(offset).limit(n)


def union_usage(*logs: DataFrame) -> DataFrame:
    """API usage logs of several apps as one log; repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), logs)


def concat_pages(*pages: DataFrame) -> DataFrame:
    """Landed page sets as one, duplicates kept; ``(run_id, page_no)`` plus
    each result's position give the processing order."""
    return reduce(lambda a, b: a.unionByName(b), pages)

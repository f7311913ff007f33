"""New keys: dense, repeatable ids after an existing maximum, and key remapping.

A global ``row_number()`` would move every row into one partition. Instead
rows are range-partitioned on the sort key, each range is numbered locally,
and a running total over the per-range counts (one row per range, so tiny)
gives each range its offset. The result equals a global rank by the sort key
whatever the partitioning, provided the sort key is unique. The numbered
ranges are checkpointed into the shared folder so that every reader sees the
same ranges, even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcrm.session import shared_dir


def _ranges(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def assign_dense_ids(df: DataFrame, order_by: Sequence[str], start: int | Column, id_col: str,
                     ranges: int | None = None) -> DataFrame:
    """Adds ``id_col`` = ``start`` + the 1-based rank of each row by ``order_by``.

    ``start`` may be a number or a scalar Column (for example a scalar
    subquery for the table's largest key).
    """
    n = ranges or _ranges(df)
    shared_dir(df.sparkSession)
    # The range a row lands in is only stable once written: it is read twice
    # below (counts and local numbers), so it is checkpointed first.
    bucketed = df.repartitionByRange(n, *order_by).withColumn("_range", F.spark_partition_id()) \
        .checkpoint(eager=True)
    counts = bucketed.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    start_c = start if isinstance(start, Column) else F.lit(start)
    return bucketed.withColumn("_rn", local).join(F.broadcast(offsets), "_range").withColumn(
        id_col, (start_c + F.col("_offset") + F.col("_rn")).cast("bigint")
    ).drop("_range", "_rn", "_offset")


def max_key(df: DataFrame, key: str) -> Column:
    """The largest key of a table (0 when empty) as a scalar subquery."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


def remap(df: DataFrame, column: str, key_map: DataFrame, old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Replaces ``column`` by its new key from a unique ``(old, new)`` map;
    a key with no entry becomes NULL, and one with two entries is an error."""
    twice = F.raise_error(F.concat(F.lit("two new keys for "), F.col(old).cast("string"))).cast("bigint")
    m = key_map.groupBy(F.col(old).alias("_remap_old")).agg(F.min(new).alias("_remap_new"), F.count("*").alias("_n"), F.first(old).alias(old)) \
        .select("_remap_old", F.when(F.col("_n") > 1, twice).otherwise(F.col("_remap_new")).alias("_remap_new"))
    return df.join(m, df[column] == m["_remap_old"], "left").withColumn(column, F.col("_remap_new")) \
        .drop("_remap_old", "_remap_new")

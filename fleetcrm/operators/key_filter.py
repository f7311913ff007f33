"""A small filter that tells most rows without a match from the others before a join, so that they are not shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, kept in numbers of 64. More keys let more rows through that have no match; none with a match is lost.
BITS = 1 << 24


def with_possible(rows: DataFrame, keys: DataFrame, on: list[str], to: str, bits: int = BITS) -> DataFrame:
    """``rows`` with the flag ``to``: false only where ``keys`` has no row with equal ``on`` columns."""
    place = F.pmod(F.xxhash64(*on), F.lit(bits))
    one = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    known = keys.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word")).agg(F.bit_or(one).alias("_known"))
    found: Column = F.coalesce(F.col("_known").bitwiseAND(one) != 0, F.lit(False))
    return rows.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")).join(F.broadcast(known), "_word", "left") \
        .withColumn(to, found).drop("_word", "_place", "_known")

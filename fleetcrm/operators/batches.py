"""Large tables cut into numbered batches that can be read one at a time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.operators.keys import assign_dense_ids


def write_batches(rows: DataFrame, key: str, size: int, folder: str) -> None:
    """Writes ``rows`` in order of their unique ``key`` as batches of ``size`` rows; only the last may be smaller.

    Each batch is a folder of its own, ``batch=1`` and so on, with all columns as they are, so a copy can take one at a
    time and go on with the next after a stop.
    """
    numbered = assign_dense_ids(rows, [key], 0, "batch").withColumn("batch", F.ceil(F.col("batch") / size))
    numbered.repartitionByRange("batch").sortWithinPartitions("batch", key).write.partitionBy("batch").parquet(folder)


def read_batch(spark: SparkSession, folder: str, batch: int) -> DataFrame:
    """One batch; no other is read."""
    return spark.read.parquet(os.path.join(folder, f"batch={batch}"))


def directory(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """What each batch holds: ``batch_no``, its first and last key and its number of rows."""
    return spark.read.parquet(folder).groupBy(F.col("batch").cast("bigint").alias("batch_no")).agg(
        F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count("*").alias("row_count"))

"""Reading CRM tables with declared schemas, and writing new snapshots of them."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetcrm.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one CRM table with its declared schema and an optional column list.

    Selecting the columns up front lets the Parquet scan read only those
    columns; filters written later are pushed into the same scan by Catalyst.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables of one folder, by name: ``tables["branches"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def paths(self, name: str) -> list[str]:
        """The files or folders that hold a table's rows."""
        return [table_path(self.folder, name)]

    def cols(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)


def write_snapshot(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a new snapshot of table ``name`` under ``folder``.

    A snapshot folder is always new; inputs are never overwritten. Streaming
    batches pass ``overwrite`` so that a replayed batch replaces its own output.
    """
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name)) if name in SCHEMAS else \
        spark.read.parquet(table_path(folder, name))

"""Account tables stored in buckets by account, so that joins between them need no shuffle."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from fleetcrm.sources.kept import kept_result
from fleetcrm.sources.schemas import SCHEMAS
from fleetcrm.sources.tables import Tables, table_path

#: The stored tables and the column that holds a row's account.
ACCOUNT_OF = {
    "customer_accounts": "in_customer_id", "service_addresses": "in_customer_id", "customer_contacts": "in_customer_id",
    "quote_line_items": "customer_id", "unqualified_leads": "in_customer_id", "lead_addresses": "in_customer_id",
    "lead_contacts": "in_customer_id",
}


class BucketedTables(Tables):
    """The tables of a folder, with those of ``ACCOUNT_OF`` read from a copy in buckets by account.

    The copy is written once, with one shuffle of each table, and serves all jobs until a table changes. Equal accounts
    lie in buckets of equal number, in order, so joins and groupings by account start from the scan. Joins by account
    and kind need the session setting ``spark.sql.requireAllClusterKeysForCoPartition=false`` for that (``build_session``
    sets it); without it they shuffle, with the same result.

    One task reads one bucket. If a single account holds a large part of all rows, use ``Tables``, where Spark can split it.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in ACCOUNT_OF:
            return super().__getitem__(name)
        source, key = super().__getitem__(name), ACCOUNT_OF[name]

        def build(made: str) -> None:
            # Rows are dealt as the buckets are, so every task writes one file.
            self._register(name, os.path.join(made, "rows"))
            source.repartition(self.buckets, key).write.insertInto(self._catalog_name(os.path.join(made, "rows")))

        made = kept_result(self.spark, f"{name}_in_{self.buckets}_buckets", [table_path(self.folder, name)], build)
        return self.spark.table(self._register(name, os.path.join(made, "rows")))

    def cols(self, name: str, *columns: str) -> DataFrame:
        return self[name].select(*columns)

    @staticmethod
    def _catalog_name(path: str) -> str:
        return "by_account_" + hashlib.md5(path.encode()).hexdigest()

    def _register(self, name: str, path: str) -> str:
        """Names the stored buckets in the session's catalog, which is where Spark looks up how rows are dealt."""
        table, key = self._catalog_name(path), ACCOUNT_OF[name]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name])
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                       f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return table

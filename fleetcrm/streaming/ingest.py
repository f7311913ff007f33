"""Lead ingestion as a stream: each batch of landed pages is ingested against everything accepted before it.

Pages of a run may land in different batches and in any order. Landed pages are kept, and a batch ingests each page that
counts for the first time now: its own, and earlier ones that had to wait for it.

A batch writes its new rows into ``tables/batch_id=N``, with a marker written last. Batch N reads the starting tables
plus the new rows of the marked batches before it, so a batch replayed after a failure sees what it saw the first time
and overwrites its own folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.operators.ingest import materialize
from fleetcrm.plans.ingest import AS_OF, decide, write_ingested
from fleetcrm.session import list_names, path_exists, write_marker
from fleetcrm.sources import place_pages as pp
from fleetcrm.sources.schemas import SCHEMAS
from fleetcrm.sources.tables import Tables, table_path
from fleetcrm.streaming.jobs import BATCH, LANDED_PAGES, run_to_end, stream_table

DONE = "_ACCEPTED"
GROWING = ("unqualified_leads", "lead_addresses", "lead_contacts", "api_usage_log")


class AcceptedTables(Tables):
    """The tables as accepted before a batch. Tables that only grow are the starting table plus every batch's new rows;
    any other is read from the newest batch that wrote it."""

    def __init__(self, spark: SparkSession, folders: list[str], start: str):
        super().__init__(spark, start)
        self.folders = folders

    def paths(self, name: str) -> list[str]:
        written = [p for p in (table_path(f, name) for f in self.folders) if path_exists(self.spark, p)]
        start = table_path(self.folder, name)
        return [start, *written] if name in GROWING else [written[-1] if written else start]

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self.paths(name))

    def cols(self, name: str, *columns: str) -> DataFrame:
        return self[name].select(*columns)


def accepted_before(spark: SparkSession, out: str, batch_id: int, start: str) -> AcceptedTables:
    """Tables accepted by the finished batches before ``batch_id``."""
    root = os.path.join(out, "tables")
    done = [int(p.split("=", 1)[1]) for p in list_names(spark, root)
            if p.startswith(f"{BATCH}=") and path_exists(spark, os.path.join(root, p, DONE))]
    return AcceptedTables(spark, [os.path.join(root, f"{BATCH}={n}") for n in sorted(done) if n < batch_id], start)


def newly_counted(landed: DataFrame, batch_id: int) -> DataFrame:
    """Pages that count since ``batch_id`` and didn't before. ``landed`` holds all pages with the batch they came in.

    Which pages count is decided on their keys and tokens alone; whole pages are read only from the batches that hold a
    new one.
    """
    keys = landed.where(F.col(BATCH) <= batch_id).select("run_id", "page_no", "next_page_token", BATCH)
    touched = keys.where(F.col(BATCH) == batch_id).select("run_id").distinct()
    chains = materialize(keys.join(touched, "run_id", "left_semi"))
    before = pp.mark_counted(chains.where(F.col(BATCH) < batch_id)).where("counted").select("run_id", "page_no")
    new = pp.mark_counted(chains).where("counted").join(before, ["run_id", "page_no"], "left_anti").select(BATCH, "run_id", "page_no")
    return pp.with_size(landed.join(new, [BATCH, "run_id", "page_no"], "left_semi").drop(BATCH))


def ingest_batch_writer(spark: SparkSession, start: str, out: str,
                        as_of: dt.datetime) -> Callable[[DataFrame, int], None]:
    pages_dir = os.path.join(out, "pages")

    def write(pages: DataFrame, batch_id: int) -> None:
        pages.write.mode("overwrite").parquet(os.path.join(pages_dir, f"{BATCH}={batch_id}"))
        base = accepted_before(spark, out, batch_id, start)
        landed = spark.read.schema(LANDED_PAGES).parquet(pages_dir)
        counted = materialize(newly_counted(landed, batch_id))
        dest = os.path.join(out, "tables", f"{BATCH}={batch_id}")
        write_ingested(base, counted, decide(base, counted, as_of), dest, as_of, mode="overwrite", whole=False)
        write_marker(spark, os.path.join(dest, DONE), str(batch_id))
    return write


def run_ingest(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
               as_of: dt.datetime = AS_OF) -> DataFrame:
    """Ingests the landed pages of ``folder`` as a stream, starting from the
    tables of ``folder``; returns every batch's decisions."""
    pages = stream_table(spark, folder, "place_pages", max_files).dropDuplicates(["run_id", "page_no"])
    run_to_end(pages, "append", ingest_batch_writer(spark, folder, out, as_of), os.path.join(out, "checkpoint"))
    return spark.read.parquet(os.path.join(out, "tables", f"{BATCH}=*", "decisions.parquet"))

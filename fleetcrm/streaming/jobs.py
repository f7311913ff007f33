"""Structured Streaming jobs over landed usage rows and place pages.

Every job reads its input as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and writes each micro-batch's output into
its own ``batch_id=N`` folder with overwrite. A batch that is replayed after
a failure rewrites the same folder, so a restart from the checkpoint gives
the same result as one uninterrupted run. ``run_*`` functions drive a stream
to the end of the available input (``availableNow``) and return the final
result read back from the sink.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcrm.functions.columns import fold
from fleetcrm.operators import campaigns as cp
from fleetcrm.sources import place_pages as pp
from fleetcrm.sources.schemas import SCHEMAS
from fleetcrm.session import is_folder, path_exists
from fleetcrm.sources.tables import table_path

BATCH = "batch_id"
COSTED_PAGES = T.StructType([
    *[SCHEMAS["place_pages"][c] for c in ("run_id", "campaign_id", "page_no", "next_page_token")],
    T.StructField("n_results", T.LongType()), T.StructField(BATCH, T.LongType())])
SEARCH_KEY = ["location_key", "keyword_key", "miles"]
LET_THROUGH = "location_key string, keyword_key string, miles int, first_at timestamp_ntz, batch_id long"
LANDED_PAGES = T.StructType(list(SCHEMAS["place_pages"].fields) + [T.StructField(BATCH, T.LongType())])


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of ``folder`` read as a file stream. A table stored as one file
    is addressed through a one-file glob, which the file source accepts."""
    path = table_path(folder, name)
    if path_exists(spark, path) and not is_folder(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch into its own folder, replacing a replay."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out, f"{BATCH}={batch_id}"))
    return write


def run_to_end(query_df: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (query_df.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def newest_rows(spark: SparkSession, out: str, key: str) -> DataFrame:
    """The whole result of a sink whose batches hold changed rows only: each key's row from its latest batch."""
    changes = spark.read.parquet(out)
    rows = changes.groupBy(key).agg(F.max_by(F.struct(*[c for c in changes.columns if c != BATCH]), BATCH).alias("r"))
    return rows.select("r.*")


def monthly_usage_stream(usage: DataFrame, cap: int = cp.DEFAULT_API_CAP) -> DataFrame:
    """Running API requests per calendar month of the usage rows seen so far,
    with an over-cap flag. State is one row per month."""
    month = F.trunc(F.to_date("dt_acquired"), "month")
    return usage.groupBy(month.alias("month")).agg(
        F.coalesce(F.sum("api_requests"), F.lit(0)).cast("bigint").alias("api_requests")
    ).withColumn("over_cap", F.col("api_requests") >= cap)


def run_monthly_usage(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Each batch writes only the months that its rows change."""
    usage = stream_table(spark, folder, "api_usage_log", max_files)
    sink = os.path.join(out, "changed_months")
    run_to_end(monthly_usage_stream(usage), "update", batch_writer(sink), os.path.join(out, "checkpoint"))
    return newest_rows(spark, sink, "month")


def keyed_searches(usage: DataFrame) -> DataFrame:
    """The searches of the lead-generation app by folded location and keyword, without those that lack a part."""
    keyed = usage.where(F.col("app") == cp.LEADGEN_APP).select(
        fold("location").alias("location_key"), fold("keyword").alias("keyword_key"), "miles", "dt_acquired")
    return keyed.dropna(subset=SEARCH_KEY)


def search_batch_writer(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """Lets through the searches of a batch that no earlier batch had.

    A batch's searches are counted once and stored under ``counts``. Those that are missing among the searches let
    through by earlier batches go to ``let_through``, so that folder holds every search once, with no expiry. The
    stream itself keeps no state; only earlier batches are looked at, so a replayed batch rewrites the same result.
    """
    counts_dir, let_dir = os.path.join(out, "counts"), os.path.join(out, "let_through")

    def write(batch: DataFrame, batch_id: int) -> None:
        here = os.path.join(counts_dir, f"{BATCH}={batch_id}")
        batch.groupBy(*SEARCH_KEY).agg(F.min("dt_acquired").alias("first_at"), F.count("*").alias("times")).write.mode("overwrite").parquet(here)
        new = spark.read.parquet(here).drop("times")
        if path_exists(spark, let_dir):
            made = spark.read.schema(LET_THROUGH).parquet(let_dir).where(F.col(BATCH) < batch_id)
            new = new.join(made, SEARCH_KEY, "left_anti")
        new.write.mode("overwrite").parquet(os.path.join(let_dir, f"{BATCH}={batch_id}"))
    return write


def run_new_searches(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Each search let through once, with the time it was first made and how often it was made in all batches."""
    usage = stream_table(spark, folder, "api_usage_log", max_files)
    run_to_end(keyed_searches(usage), "append", search_batch_writer(spark, out), os.path.join(out, "checkpoint"))
    return spark.read.parquet(os.path.join(out, "counts")).groupBy(*SEARCH_KEY).agg(
        F.min("first_at").alias("first_at"), F.sum("times").alias("times"))


def charge_batch_writer(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """Charges the runs a batch of new (already de-duplicated) pages touches.

    The new pages are stored under the batch's folder; every run they belong
    to is re-costed from all of its stored pages (a run has at most three),
    and the new costs are stored for the batch. Only earlier batches and this
    one are read, so a replayed batch rewrites the same result.
    """
    pages_dir = os.path.join(out, "pages")
    costs_dir = os.path.join(out, "run_costs")

    def write(batch: DataFrame, batch_id: int) -> None:
        narrow = pp.with_size(batch).select(*[f.name for f in COSTED_PAGES if f.name != BATCH])
        narrow.write.mode("overwrite").parquet(os.path.join(pages_dir, f"{BATCH}={batch_id}"))
        landed = spark.read.schema(COSTED_PAGES).parquet(pages_dir).where(F.col(BATCH) <= batch_id)
        touched = landed.where(F.col(BATCH) == batch_id).select("run_id").distinct()
        costs = cp.costs_of(pp.mark_counted(landed.join(touched, "run_id", "left_semi")).where("counted"))
        costs.write.mode("overwrite").parquet(os.path.join(costs_dir, f"{BATCH}={batch_id}"))
    return write


def run_charge_requests(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Per campaign with a counted page: runs and summed run cost, after all
    landed pages have streamed in. A re-landed page is dropped by the
    stream's de-duplication state, so it is charged once across restarts."""
    pages = stream_table(spark, folder, "place_pages", max_files).dropDuplicates(["run_id", "page_no"])
    run_to_end(pages, "append", charge_batch_writer(spark, out), os.path.join(out, "checkpoint"))
    return charges_so_far(spark, out)


def charges_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Latest cost of each run, summed per campaign."""
    costs = spark.read.parquet(os.path.join(out, "run_costs"))
    latest = costs.groupBy("run_id").agg(F.max_by(F.struct("campaign_id", "cost"), BATCH).alias("c"))
    return latest.groupBy(F.col("c.campaign_id").alias("campaign_id")).agg(
        F.count("*").alias("runs"), F.sum("c.cost").cast("bigint").alias("cost"))


"""Card payments settled as they arrive: requests and gateway answers meet whenever both are there.

A batch stores its requests and answers, then settles again every invoice they touch, from all that has arrived. An answer
may come days late, twice or before its request, so nothing expires. New charges go to the ledger once: those that an
earlier batch has posted are left out. A batch reads earlier batches and itself only, so a replayed one writes the same
rows over its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetcrm.operators import payments as pay
from fleetcrm.operators.ingest import materialize
from fleetcrm.session import path_exists
from fleetcrm.sources.schemas import SCHEMAS
from fleetcrm.sources.tables import Tables
from fleetcrm.streaming.jobs import BATCH, run_to_end, stream_table


LANDED_LOG = StructType([*SCHEMAS["payment_log"].fields, StructField(BATCH, LongType())])


def _invoice_of_request() -> Column:
    """Request and invoice as one key that is never NULL."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("request_id", "invoice_id")])


def payment_batch_writer(spark: SparkSession, invoices: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    landed_dir, settled_dir, ledger_dir = (os.path.join(out, name) for name in ("landed", "settled", "ledger"))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"{BATCH}={batch_id}"
        batch.where("kind in ('request', 'answer')").write.mode("overwrite").parquet(os.path.join(landed_dir, part))
        landed = spark.read.schema(LANDED_LOG).parquet(landed_dir).where(F.col(BATCH) <= batch_id) \
            .withColumn("_pair", _invoice_of_request())
        touched = landed.where(F.col(BATCH) == batch_id).select("_pair").distinct()
        log = materialize(landed.join(touched, "_pair", "left_semi").drop(BATCH, "_pair"))
        asked, answers = pay.allocations(log), pay.gateway_answers(log)
        pay.settle(asked, answers).write.mode("overwrite").parquet(os.path.join(settled_dir, part))
        new = pay.with_problems(pay.charges(answers), asked, invoices).withColumn("_pair", _invoice_of_request())
        if batch_id and path_exists(spark, ledger_dir):
            posted = spark.read.schema(f"_pair string, transaction_id string, {BATCH} long").parquet(ledger_dir).where(F.col(BATCH) < batch_id)
            new = new.join(posted, ["_pair", "transaction_id"], "left_anti")
        new.write.mode("overwrite").parquet(os.path.join(ledger_dir, part))
    return write


def run_payments(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Settles all payments that have arrived in ``folder``; returns the state of every invoice of every request.

    ``out`` keeps the ledger (``ledger``: each charge once, with the problem of a charge whose invoice is unknown or
    another customer's) and what a restart needs.
    """
    log = stream_table(spark, folder, "payment_log", max_files)
    run_to_end(log, "append", payment_batch_writer(spark, Tables(spark, folder)["invoices"], out), os.path.join(out, "checkpoint"))
    settled = spark.read.parquet(os.path.join(out, "settled"))
    newest = F.max_by(F.struct(*[c for c in settled.columns if c != BATCH]), BATCH).alias("newest")
    return settled.groupBy("request_id", "invoice_id").agg(newest).select("newest.*")

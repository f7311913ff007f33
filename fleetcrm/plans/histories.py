"""Customer histories, ready for a long copy."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.operators.batches import directory, write_batches
from fleetcrm.session import run_dir
from fleetcrm.sources.tables import Tables

HISTORIES = ("note", "change")
BATCH_ROWS = 3000

HISTORY_BATCHES_SQL = f"""WITH numbered AS (
  SELECT kind, activity_id, (row_number() OVER (PARTITION BY kind ORDER BY activity_id) - 1) // {BATCH_ROWS} + 1 AS batch_no
  FROM account_activity WHERE kind IN ('note', 'change'))
SELECT kind, batch_no, min(activity_id) AS first_id, max(activity_id) AS last_id, count(*) AS row_count FROM numbered GROUP BY ALL"""


def history_batches(spark: SparkSession, folder: str, size: int = BATCH_ROWS) -> DataFrame:
    """Cuts both customer histories into batches in order of their keys, writes each batch on its own and lists them."""
    activity, out = Tables(spark, folder)["account_activity"], run_dir(spark, "history_batches")
    listed = []
    for kind in HISTORIES:
        rows, path = activity.where(F.col("kind") == kind), os.path.join(out, kind)
        if rows.isEmpty():
            continue
        write_batches(rows, "activity_id", size, path)
        listed.append(directory(spark, path, "activity_id").select(F.lit(kind).alias("kind"), "*"))
    nothing = spark.createDataFrame([], "kind string, batch_no bigint, first_id bigint, last_id bigint, row_count bigint")
    return reduce(DataFrame.unionByName, listed, nothing)

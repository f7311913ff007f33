"""Raw place-search responses that arrive as JSON text: good pages land as a table, broken records are set aside."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetcrm.session import run_dir
from fleetcrm.sources.schemas import PLACE_PAGES
from fleetcrm.sources.tables import write_snapshot

#: What a page must have.
REQUIRED = ("run_id", "campaign_id", "location_id", "keyword", "page_no", "fetched_at", "results")
#: How times are written.
TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

_CORRUPT = "_corrupt"


def read_responses(records: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``page`` (the declared columns) and ``reason``: ``broken`` if the text isn't whole JSON, ``type`` if a field has
    another type than declared, ``missing`` if a required one is absent or null, NULL for a good page. Fields that aren't
    declared are ignored."""
    schema = StructType([*PLACE_PAGES.fields, StructField(_CORRUPT, StringType())])
    page = F.from_json(body, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **TIME_FORMAT})
    whole = F.try_parse_json(body).isNotNull()
    read = records.withColumn("page", page)
    lacks = F.lit(False)
    for name in REQUIRED:
        lacks |= F.col("page")[name].isNull()
    reason = F.when(~F.coalesce(whole, F.lit(False)), "broken").when(F.col("page")[_CORRUPT].isNotNull(), "type").when(lacks, "missing")
    return read.withColumn("reason", reason)


def land_responses(records: DataFrame, body: str = "body") -> DataFrame:
    """Writes the good pages of ``records`` as a new ``place_pages`` table and all others, with their text and the reason,
    as ``quarantine``. Returns the other columns of every record with ``reason`` and the number of ``results`` on a good page."""
    spark = records.sparkSession
    out = run_dir(spark, "land_responses")
    # Texts are parsed once; both tables and the result come from what was read.
    path = os.path.join(out, "read.parquet")
    read_responses(records, body).write.parquet(path)
    read = spark.read.parquet(path)
    good = F.col("reason").isNull()
    write_snapshot(read.where(good).select(*[F.col("page")[c].alias(c) for c in PLACE_PAGES.names]), out, "place_pages")
    write_snapshot(read.where(~good).drop("page"), out, "quarantine")
    return read.select(*[c for c in records.columns if c != body], "reason", F.when(good, F.size("page.results")).cast("bigint").alias("results"))

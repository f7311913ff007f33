"""Landed place-search pages: which pages count, and one row per candidate place.

A search run fetches up to three pages; page n+1 is only fetched when page n
handed out a ``next_page_token``. Landed pages can repeat (a re-landed page
is an identical row) and a page can land after a page whose token was empty;
such a page was never really part of the run and does not count.

Both steps partition by ``run_id`` only, and a run holds at most a few pages,
so no group can grow with the data; a campaign that owns a large share of the
runs spreads over as many tasks as its runs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcrm.sources.schemas import PLACE_PAGES

MAX_PAGES = 3
CANDIDATE_KEY = ["run_id", "page_no", "position"]


def read_place_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Pages read with the declared schema (Parquet, or JSON Lines as landed)."""
    reader = spark.read.schema(PLACE_PAGES)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def _token_present(c: str = "next_page_token"):
    return F.coalesce(F.col(c) != "", F.lit(False))


def mark_counted(pages: DataFrame) -> DataFrame:
    """Adds ``counted`` to each distinct page: page 1 counts, page n+1 counts
    when page n counts and has a token, up to three pages.

    Re-landed copies are dropped first (copies agree on ``(run_id,
    page_no)``). One window, partitioned by run, then does both the
    de-duplication and the chain test, so the pages are shuffled once.
    """
    w = Window.partitionBy("run_id").orderBy("page_no")
    distinct = pages.withColumn("_prev_page", F.lag("page_no").over(w)).where(
        F.col("_prev_page").isNull() | (F.col("_prev_page") != F.col("page_no"))
    ).drop("_prev_page")
    breaks = F.sum(F.when(_token_present(), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    return distinct.withColumn(
        "counted",
        (F.row_number().over(w) == F.col("page_no"))
        & (F.coalesce(breaks, F.lit(0)) == 0)
        & (F.col("page_no") <= MAX_PAGES),
    )


def counted_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages that count, with ``n_results``."""
    return with_size(mark_counted(pages).where("counted").drop("counted"))


def with_size(pages: DataFrame) -> DataFrame:
    """Pages with ``n_results``, the number of results on them."""
    return pages.withColumn("n_results", F.when(F.col("results").isNull(), 0).otherwise(F.size("results")).cast("bigint"))


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Distinct landed pages that do not count, by run and page."""
    return mark_counted(pages).where(~F.col("counted")).select("run_id", "page_no", "campaign_id", "fetched_at")


def candidates(pages: DataFrame) -> DataFrame:
    """One row per result of a counted page, keyed ``(run_id, page_no, position)``
    with a 1-based position; that key is also the processing order ``seq``.

    Columns: the page's campaign, branch, keyword and fetch time; the
    result's name and place id; ``name``, ``phone``, ``website``, ``lat``,
    ``lng`` and ``components`` from its details (NULL when details are NULL).
    """
    return results_of(counted_pages(pages))


def results_of(counted: DataFrame) -> DataFrame:
    """The candidates on pages already known to count."""
    counted = counted.select(
        "run_id", "page_no", "campaign_id", "location_id", "keyword", "fetched_at",
        F.posexplode("results").alias("_pos", "r"),
    )
    d = F.col("r.details.result")
    return counted.select(
        "run_id", "page_no", (F.col("_pos") + 1).cast("int").alias("position"),
        "campaign_id", "location_id", "keyword", "fetched_at",
        F.col("r.result_name").alias("result_name"),
        F.col("r.result_place_id").alias("place_id"),
        d["name"].alias("name"),
        d["formatted_phone_number"].alias("phone"),
        d["website"].alias("website"),
        d["geometry"]["location"]["lat"].alias("lat"),
        d["geometry"]["location"]["lng"].alias("lng"),
        d["address_components"].alias("components"),
        F.col("r.details").isNotNull().alias("has_details"),
    )


# The counted-pages rule and candidate flattening in plain SQL.
COUNTED_PAGES_CTE = """pages_once AS (
  SELECT DISTINCT ON (run_id, page_no) * FROM place_pages ORDER BY run_id, page_no),
pages_marked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_no) AS rn,
         coalesce(sum(CASE WHEN coalesce(next_page_token <> '', false) THEN 0 ELSE 1 END)
                  OVER (PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS breaks
  FROM pages_once),
counted AS (
  SELECT * EXCLUDE (rn, breaks), CAST(coalesce(len(results), 0) AS BIGINT) AS n_results FROM pages_marked
  WHERE rn = page_no AND breaks = 0 AND page_no <= 3)"""

CANDIDATES_CTE = COUNTED_PAGES_CTE + """,
cand AS (
  SELECT run_id, page_no, CAST(pos AS INTEGER) AS position, campaign_id, location_id, keyword, fetched_at,
         r.result_name AS result_name, r.result_place_id AS place_id, r.details.result.name AS name,
         r.details.result.formatted_phone_number AS phone, r.details.result.website AS website,
         r.details.result.geometry.location.lat AS lat, r.details.result.geometry.location.lng AS lng,
         r.details.result.address_components AS components, r.details IS NOT NULL AS has_details
  FROM (SELECT *, unnest(results) AS r, unnest(generate_series(1, len(results))) AS pos FROM counted))"""

READ_PLACE_PAGES_SQL = f"""WITH {CANDIDATES_CTE}
SELECT run_id, page_no, position, campaign_id, location_id, keyword, result_name, place_id, name, phone, website,
       lat, lng FROM cand"""

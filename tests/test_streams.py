"""Streams equal their batch results, also when the input lands in several
files and the stream is stopped and restarted from its checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from fleetcrm.plans import streams as plans
from fleetcrm.sources.tables import Tables
from fleetcrm.streaming import jobs
from tests.compare import assert_same, spark_rows

CASES = [
    (plans.stream_monthly_usage, plans.STREAM_MONTHLY_USAGE_SQL),
    (plans.stream_new_searches, plans.STREAM_NEW_SEARCHES_SQL),
    (plans.stream_charge_requests, plans.STREAM_CHARGE_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def _split(spark, src: str, name: str, parts: int) -> str:
    """A folder where table ``name`` lands as ``parts`` files, one per run range."""
    dest = tempfile.mkdtemp(prefix="landing-")
    df = Tables(spark, src)[name]
    key = "run_id" if name == "place_pages" else "dt_acquired"
    df.repartitionByRange(parts, key).write.parquet(os.path.join(dest, f"{name}.parquet"))
    return dest


@pytest.mark.parametrize("runner,name", [
    (jobs.run_monthly_usage, "api_usage_log"),
    (jobs.run_new_searches, "api_usage_log"),
    (jobs.run_charge_requests, "place_pages"),
])
def test_restart_gives_the_same_result(spark, sf_dir, runner, name):
    split = _split(spark, sf_dir, name, 4)
    files = sorted(f for f in os.listdir(os.path.join(split, f"{name}.parquet")) if f.endswith(".parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(landing, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="restart-")
    for wave in (files[:2], files[2:]):
        for f in wave:
            shutil.copy(os.path.join(split, f"{name}.parquet", f), os.path.join(landing, f"{name}.parquet", f))
        got = runner(spark, landing, out, max_files=1)
    again = runner(spark, landing, out, max_files=1)
    whole = runner(spark, sf_dir, tempfile.mkdtemp(prefix="whole-"))
    assert spark_rows(got) == spark_rows(whole)
    assert spark_rows(again) == spark_rows(whole)


def test_batches_write_only_what_is_new(spark, sf_dir):
    split, out = _split(spark, sf_dir, "api_usage_log", 4), tempfile.mkdtemp(prefix="changes-")
    whole = jobs.run_monthly_usage(spark, split, out, max_files=1)
    changes = spark.read.parquet(os.path.join(out, "changed_months"))
    # The files follow each other in time, so each month lies in one file or in two neighbouring ones.
    assert whole.count() <= changes.count() <= whole.count() + 3
    out = tempfile.mkdtemp(prefix="changes-")
    searches = jobs.run_new_searches(spark, split, out, max_files=1)
    let = spark.read.parquet(os.path.join(out, "let_through"))
    assert let.select("batch_id").distinct().count() > 1
    assert spark_rows(let.select("location_key", "keyword_key", "miles")) == spark_rows(searches.select("location_key", "keyword_key", "miles"))


def test_pages_that_land_late_are_ingested_once(spark, small_dir):
    from fleetcrm.sources import place_pages as pp
    from fleetcrm.streaming.ingest import run_ingest

    pages = Tables(spark, small_dir)["place_pages"]
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="late-")
    for name in os.listdir(small_dir):
        if name != "place_pages.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(landing, name))
    landed = os.path.join(landing, "place_pages.parquet")
    # The third pages come first and must wait for the second ones.
    for condition in ("page_no in (1, 3)", "page_no = 2"):
        pages.where(condition).coalesce(1).write.mode("append").parquet(landed)
        decisions = run_ingest(spark, landing, out)
    expected = pp.candidates(pages).select(*pp.CANDIDATE_KEY)
    assert spark_rows(decisions.select(*pp.CANDIDATE_KEY)) == spark_rows(expected)
    for key, added in (("new_lead_id", "is_new_lead"), ("new_address_id", "adds_address"), ("new_contact_id", "adds_contact")):
        ids = decisions.where(added).select(key)
        assert ids.count() == ids.distinct().count() > 0

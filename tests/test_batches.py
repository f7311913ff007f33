"""Histories cut into batches, and raw search responses landed, against the tables they come from."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from fleetcrm.operators.batches import directory, read_batch, write_batches
from fleetcrm.plans import histories as plans
from fleetcrm.session import run_dir, shared_dir
from fleetcrm.sources.place_responses import land_responses
from fleetcrm.sources.tables import Tables, read_snapshot
from tests.compare import assert_same


def test_history_batches_match_sql(spark, sf_dir, duck):
    assert_same(plans.history_batches(spark, sf_dir), duck, plans.HISTORY_BATCHES_SQL)


def test_batches_together_are_the_table(spark, small_dir):
    rows = Tables(spark, small_dir)["account_activity"].where("kind = 'note'").repartition(5)
    folder = run_dir(spark, "batches")
    write_batches(rows, "activity_id", 7, folder)
    listed = {r.batch_no: r for r in directory(spark, folder, "activity_id").collect()}
    assert sorted(listed) == list(range(1, len(listed) + 1)) and {r.row_count for n, r in listed.items() if n < len(listed)} == {7}
    parts = [read_batch(spark, folder, n) for n in (1, 2, len(listed))]
    for n, part in zip((1, 2, len(listed)), parts):
        ids = sorted(r.activity_id for r in part.select("activity_id").collect())
        assert (ids[0], ids[-1], len(ids)) == (listed[n].first_id, listed[n].last_id, listed[n].row_count)
    whole = spark.read.parquet(folder).drop("batch").select(rows.columns)
    assert whole.exceptAll(rows).count() == rows.exceptAll(whole).count() == 0


def test_good_pages_land_and_broken_records_are_set_aside(spark):
    # Made-up responses for the test: whole, cut off, mistyped at two depths, incomplete, with a field more, empty.
    place = {"result_name": "Acme", "result_place_id": "p1", "details": {"result": {"name": "Acme", "geometry": {"location": {"lat": 1.5, "lng": -2.25}},
             "address_components": [{"long_name": "Shelby", "types": ["locality"]}]}}}
    page = {"run_id": 1, "campaign_id": 2, "location_id": 14, "keyword": "wash", "page_no": 1, "next_page_token": None, "fetched_at": "2025-01-02T03:04:05.123456", "results": [place, place]}
    bad_place = {**place, "details": {"result": {"geometry": {"location": {"lat": "north"}}}}}
    whole = json.dumps(page)
    bodies = [whole, whole[:len(whole) // 2], json.dumps({**page, "page_no": "two"}), json.dumps({**page, "results": [bad_place]}),
              json.dumps({k: v for k, v in page.items() if k != "results"}), json.dumps({**page, "keyword": None}), json.dumps({"server": "a", **page}), "", None]
    records = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "n int, body string")
    got = {r["n"]: (r["reason"], r["results"]) for r in land_responses(records).collect()}
    assert got == {0: (None, 2), 1: ("broken", None), 2: ("type", None), 3: ("type", None), 4: ("missing", None), 5: ("missing", None), 6: (None, 2),
                   7: ("broken", None), 8: ("broken", None)}
    out = max(glob.glob(os.path.join(shared_dir(spark), "runs", "land_responses-*")), key=os.path.getmtime)
    landed = [r.asDict(recursive=True) for r in read_snapshot(spark, out, "place_pages").collect()]
    assert len(landed) == 2 and landed[0] == landed[1] and landed[0]["fetched_at"] == dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    assert landed[0]["results"][0]["details"]["result"]["geometry"]["location"] == {"lat": 1.5, "lng": -2.25}
    aside = read_snapshot(spark, out, "quarantine")
    assert aside.where(F.col("n") == 1).first()["body"] == bodies[1] and aside.count() == 7

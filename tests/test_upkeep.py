"""Upkeep jobs on small hand-made tables: campaign feeds, the search ledger, key maps and time zones."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from fleetcrm.functions.columns import wall_time
from fleetcrm.operators import campaigns as cp
from fleetcrm.operators.keys import remap
from fleetcrm.operators.payments import write_payment_report
from fleetcrm.plans import campaigns as plans
from fleetcrm.session import run_dir
from fleetcrm.sources.tables import Tables

FEED = ("op string, id long, seq long, assign_to array<string>, location array<string>, keywords array<string>, cityState string, "
        "miles int, hours int, min int, lead_amount long, active int, run_date string, run_clock string")


def test_edits_after_a_delete_or_of_unknown_campaigns_have_no_effect(spark, small_dir):
    campaigns = Tables(spark, small_dir)["leadgen_campaigns"]
    first, second = (r[0] for r in campaigns.select("id").orderBy("id").limit(2).collect())

    def change(op, key, seq):
        return op, key, seq, ["7", "8"], ["14"], ["truck wash", "a&b"], None, 10, 1, 0, 50, 1, "2025-01-02", "03:04"

    feed = [change("delete", first, 1), change("edit", first, 2), change("edit", second, 3), change("edit", 10**9, 4), change("add", None, 5)]
    new = {r["id"]: r for r in cp.apply_campaign_changes(campaigns, spark.createDataFrame(feed, FEED)).collect()}
    top = max(r[0] for r in campaigns.select("id").collect())
    assert first not in new and 10**9 not in new and set(new) - {r[0] for r in campaigns.select("id").collect()} == {top + 1}
    assert new[second]["keywords"] == "truck wash,a&b" and new[second]["run_time"] == dt.datetime(2025, 1, 2, 3, 4)


def test_a_recorded_search_is_not_chosen_again(spark, small_dir):
    ledger = run_dir(spark, "ledger")
    chosen = [{(r["campaign_id"], r["keyword"], r["search_location"], r["miles"]) for r in plans.next_search(spark, small_dir, ledger).collect()} for _ in range(2)]
    assert chosen[0] and not chosen[0] & chosen[1]


def test_two_new_keys_for_one_old_key_are_an_error(spark):
    rows = spark.createDataFrame([(1,), (2,)], "k long")
    assert sorted(r[0] or 0 for r in remap(rows, "k", spark.createDataFrame([(1, 10)], "old_id long, new_id long")).collect()) == [0, 10]
    with pytest.raises(Exception, match="two new keys"):
        remap(rows, "k", spark.createDataFrame([(1, 10), (1, 11)], "old_id long, new_id long")).collect()


def test_wall_times_do_not_follow_the_planning_machine(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        text = spark.range(1).select(wall_time(dt.datetime(2025, 12, 31, 12)).cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert text == "2025-12-31 12:00:00"


def test_a_second_report_of_a_day_replaces_the_first(spark):
    folder, report = run_dir(spark, "reports"), spark.createDataFrame([("x", 1)], "a string, b int")
    write_payment_report(report, folder, dt.date(2025, 1, 1))
    for _ in range(2):
        path = write_payment_report(report, folder, dt.date(2025, 1, 2))
    assert spark.read.option("header", True).csv(path).count() == 1
    assert spark.read.option("header", True).csv(folder).count() == 2

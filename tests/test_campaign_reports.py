"""Campaign reports against SQL, and the run history against the leads it counts."""

import datetime as dt
import random
from collections import Counter

import pytest

from fleetcrm.operators import quota
from fleetcrm.plans import campaign_reports as plans
from fleetcrm.sources.tables import Tables
from tests.compare import assert_same

CASES = [(plans.api_cap_breaches, plans.API_CAP_BREACHES_SQL), (plans.campaign_return, plans.CAMPAIGN_RETURN_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def replayed(runs, others, caps):
    """The same decisions by a plain loop over the runs."""
    spent, months, out = Counter(), Counter(), {}
    for r in sorted(runs, key=lambda r: (r["at"], r["run_id"])):
        month = r["at"].replace(day=1).date()
        used = months[month] + sum(n or 0 for at, n in others if at.replace(day=1).date() == month and at <= r["at"])
        cap = max(c for c in caps if c[0] <= month)[1]
        ok = spent[r["campaign_id"]] < r["lead_amount"] and used < cap
        out[r["run_id"]] = (r["campaign_id"], r["cost"], spent[r["campaign_id"]], used, ok)
        if ok:
            spent[r["campaign_id"]] += r["cost"]
            months[month] += r["cost"]
    return out


def test_quota_replay_equals_a_loop_over_the_runs(spark):
    # Made-up runs of five campaigns over three months, several of them at the same time.
    draw = random.Random(4)
    start = dt.datetime(2024, 9, 1)
    caps = [(dt.date(2024, 1, 1), 400), (dt.date(2024, 11, 1), 150)]
    amounts = [60, 200, 500, 5000, 0]
    runs = [{"run_id": i, "campaign_id": c, "cost": draw.randint(1, 20), "at": start + dt.timedelta(hours=draw.randrange(90 * 24)), "lead_amount": amounts[c]}
            for i in range(600) for c in [draw.randrange(5)]]
    others = [(start + dt.timedelta(hours=draw.randrange(90 * 24)), draw.choice([None, 1, 5])) for _ in range(100)]
    got = quota.replay_quota(spark.createDataFrame(runs, "run_id long, campaign_id long, cost long, at timestamp_ntz, lead_amount long"),
                             spark.createDataFrame(others, "at timestamp_ntz, n long"), plans.cap_of_month(caps)).collect()
    want = replayed(runs, others, caps)
    assert {r["run_id"]: tuple(r)[1:] for r in got} == want and len({w[-1] for w in want.values()}) == 2


def test_quota_replay_covers_every_run_of_a_campaign(spark, sf_dir):
    got = plans.replay_quota(spark, sf_dir)
    t = plans.Tables(spark, sf_dir)
    known = plans.cp.run_costs(t["place_pages"]).join(t["leadgen_campaigns"].selectExpr("id as campaign_id"), "campaign_id", "left_semi")
    assert got.count() == known.count() > got.where("allowed").count() > 0

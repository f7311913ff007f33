"""Owner reassignment against its SQL statements; unselected rows unchanged."""

import glob
import os

import pytest

from fleetcrm.plans import reassign as plans
from fleetcrm.session import shared_dir
from tests.compare import assert_same
from tests.conftest import duck_for


@pytest.mark.parametrize("job,sql", [
    (plans.reassign_matching, plans.REASSIGN_MATCHING_SQL),
    (plans.reassign_ids, plans.REASSIGN_IDS_SQL),
    (plans.handover_accounts, plans.HANDOVER_ACCOUNTS_SQL),
], ids=["reassign_matching", "reassign_ids", "handover_accounts"])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert_same(df, duck, sql)
    assert df.count() > 0


def test_unselected_rows_are_unchanged(spark, sf_dir, duck):
    plans.reassign_ids(spark, sf_dir).count()
    runs = sorted(glob.glob(os.path.join(shared_dir(spark), "runs", "reassign_ids-*")), key=os.path.getmtime)
    new = duck_for(runs[-1])
    src = os.path.join(sf_dir, "customer_accounts.parquet")
    changed = new.execute(f"""
        SELECT count(*) FROM (SELECT * FROM customer_accounts EXCEPT SELECT * FROM read_parquet('{src}'))""").fetchone()
    listed = duck.execute("SELECT count(*) FROM customer_accounts WHERE in_customer_id % 97 = 0").fetchone()
    assert changed[0] <= listed[0]
    total = new.execute("SELECT count(*) FROM customer_accounts").fetchone()[0]
    assert total == duck.execute("SELECT count(*) FROM customer_accounts").fetchone()[0]

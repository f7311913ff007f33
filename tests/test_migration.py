"""Branch migration against its SQL statements, plus key invariants."""

import pytest

from fleetcrm.plans import migration as plans
from tests.compare import assert_same

CASES = [
    (plans.exclude_prospects, plans.EXCLUDE_PROSPECTS_SQL),
    (plans.copy_addresses, plans.COPY_ADDRESSES_SQL),
    (plans.copy_quotes, plans.COPY_QUOTES_SQL),
    (plans.renumber_quotes, plans.RENUMBER_QUOTES_SQL),
    (plans.copy_quote_sites, plans.COPY_QUOTE_SITES_SQL),
    (plans.copy_line_items, plans.COPY_LINE_ITEMS_SQL),
    (plans.copy_contacts, plans.COPY_CONTACTS_SQL),
    (plans.copy_customers, plans.COPY_CUSTOMERS_SQL),
    (plans.move_prospects_and_leads, plans.MOVE_PROSPECTS_AND_LEADS_SQL),
    (plans.migrate_location, plans.MIGRATE_LOCATION_SQL),
    (plans.location_footprint, plans.LOCATION_FOOTPRINT_SQL),
    (plans.reset_lineage, plans.RESET_LINEAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert_same(df, duck, sql)
    assert df.count() > 0


def test_slice_on_a_table_longer_than_the_offset(spark):
    import os

    from tests.conftest import duck_for

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = plans.slice_addresses(spark, folder)
    assert_same(df, duck_for(folder), plans.SLICE_ADDRESSES_SQL)
    assert df.count() == 4000


def test_migration_leaves_no_dangling_keys(spark, sf_dir):
    import glob
    import os

    from fleetcrm.session import shared_dir
    from tests.conftest import duck_for

    plans.migrate_location(spark, sf_dir).count()
    runs = sorted(glob.glob(os.path.join(shared_dir(spark), "runs", "migrate_location-*")), key=os.path.getmtime)
    con = duck_for(runs[-1])
    dangling = con.execute("""
        SELECT count(*) FROM quote_line_items l
        WHERE NOT EXISTS (SELECT 1 FROM service_addresses s WHERE s.in_customer_address_id = l.service_address_id)
          AND l.id > (SELECT max(id) FROM read_parquet(?))""", [os.path.join(sf_dir, "quote_line_items.parquet")]
    ).fetchone()[0]
    assert dangling == 0
    unique = con.execute("SELECT count(*) = count(DISTINCT in_customer_address_id) FROM service_addresses").fetchone()
    assert unique[0]
    lineage = con.execute("SELECT count(*) FROM customer_accounts WHERE old_id IS NOT NULL").fetchone()[0]
    assert lineage == 0

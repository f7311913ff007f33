"""Bulk owner reassignment jobs; both write new account snapshots."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrm.operators.filters import live_condition
from fleetcrm.operators.migration import materialize
from fleetcrm.operators.reassign import pick_user, reassign, update_where
from fleetcrm.plans.accounts import ACCOUNTS_CTE, LIVE_SQL, accounts_frame
from fleetcrm.session import run_dir
from fleetcrm.sources.tables import Tables, write_snapshot

AS_OF = dt.date(2025, 12, 31)
TRAINING_BRANCH = 83


def _write(spark: SparkSession, job: str, made: dict[str, DataFrame]) -> DataFrame:
    out = run_dir(spark, job)
    for name in ("customer_accounts", "unqualified_leads", "account_activity"):
        if name in made:
            write_snapshot(made[name], out, name)
    path = os.path.join(out, "changes.parquet")
    made["changes"].write.parquet(path)
    return spark.read.parquet(path)


REASSIGN_MATCHING_SQL = f"""WITH {ACCOUNTS_CTE},
target AS (
  SELECT in_user_id, st_first_name || ' ' || st_last_name AS name FROM staff WHERE is_sales_agent = 1
  ORDER BY in_user_id LIMIT 1),
selected AS (SELECT * FROM accounts WHERE in_location_id = 83 AND {LIVE_SQL})
SELECT a.is_lead, a.account_id, t.in_user_id AS assign_to, t.in_user_id AS in_added_by,
       DATE '2025-12-31' AS dt_acquired, CASE WHEN a.is_lead THEN NULL ELSE t.name END AS st_account_manager
FROM selected a, target t"""


def reassign_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Every live account homed at the training branch goes to the first
    sales agent; the selection is made once and applied to both tables."""
    t = Tables(spark, folder)
    selected = accounts_frame(t).where(live_condition() & (F.col("in_location_id") == TRAINING_BRANCH))
    target = pick_user(t["staff"], F.col("is_sales_agent") == 1)
    made = reassign(t["customer_accounts"], t["unqualified_leads"], selected, target, AS_OF)
    return _write(spark, "reassign_matching", made)


REASSIGN_IDS_SQL = """WITH target AS (
  SELECT in_user_id, st_first_name || ' ' || st_last_name AS name FROM staff ORDER BY in_user_id DESC LIMIT 1)
SELECT false AS is_lead, c.in_customer_id AS account_id, t.in_user_id AS assign_to, t.in_user_id AS in_added_by,
       DATE '2025-12-31' AS dt_acquired, t.name AS st_account_manager
FROM customer_accounts c, target t WHERE c.in_customer_id % 97 = 0
UNION ALL
SELECT true, l.in_customer_id, t.in_user_id, t.in_user_id, DATE '2025-12-31', NULL
FROM unqualified_leads l, target t WHERE l.in_customer_id % 89 = 0"""


def reassign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Reassigns listed customers, leads and tasks (three independent id lists, here
    the ids divisible by 97, 89 and 101) to the staff member with the largest id."""
    t = Tables(spark, folder)
    target = pick_user(t["staff"], largest=True)
    customers, leads = t["customer_accounts"], t["unqualified_leads"]
    selected = customers.where(F.col("in_customer_id") % 97 == 0).select(
        F.lit(False).alias("is_lead"), F.col("in_customer_id").alias("account_id")).unionByName(
        leads.where(F.col("in_customer_id") % 89 == 0).select(
            F.lit(True).alias("is_lead"), F.col("in_customer_id").alias("account_id")))
    made = reassign(customers, leads, selected, target, AS_OF)
    activity = t["account_activity"]
    tasks = activity.where("kind = 'task' and activity_id % 101 = 0")
    made["account_activity"] = update_where(activity, ["activity_id"], tasks, {"in_user_id": target["in_user_id"]})
    return _write(spark, "reassign_ids", made)


HANDOVER_ACCOUNTS_SQL = f"""WITH {ACCOUNTS_CTE},
leaving AS (
  SELECT s.in_user_id AS id FROM staff s JOIN customer_accounts c ON c.assign_to = s.in_user_id
  GROUP BY s.in_user_id ORDER BY count(*) DESC, s.in_user_id LIMIT 1),
taking AS (SELECT min(in_user_id) AS id FROM staff WHERE is_sales_agent = 1 AND in_user_id <> (SELECT id FROM leaving)),
selected AS (SELECT * FROM accounts WHERE assign_to = (SELECT id FROM leaving) AND {LIVE_SQL})
SELECT CASE WHEN is_lead THEN 'lead' ELSE 'customer' END AS entity, account_id AS id, assign_to AS old_user_id,
       (SELECT id FROM taking) AS new_user_id FROM selected
UNION ALL
SELECT 'task', activity_id, in_user_id, (SELECT id FROM taking) FROM account_activity
WHERE kind = 'task' AND in_customer_id IN (SELECT account_id FROM selected WHERE NOT is_lead)"""


def handover_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """An agent leaves: the one who owns the most customers hands all live customers, their tasks and all live leads to
    the first other sales agent. The selection is made once; the three changed tables are written."""
    t = Tables(spark, folder)
    staff, customers, leads, activity = t["staff"], t["customer_accounts"], t["unqualified_leads"], t["account_activity"]
    owned = customers.select(F.col("assign_to").alias("in_user_id")).join(staff.select("in_user_id"), "in_user_id").groupBy("in_user_id").count()
    leaving = owned.agg(F.max_by("in_user_id", F.struct("count", -F.col("in_user_id")))).scalar()
    target = pick_user(staff, (F.col("is_sales_agent") == 1) & (F.col("in_user_id") != leaving))
    selected = materialize(accounts_frame(t).where(live_condition() & (F.col("assign_to") == leaving)).select("is_lead", "account_id", "assign_to"))
    made = reassign(customers, leads, selected, target, AS_OF)
    owners = selected.where("not is_lead").select(F.col("account_id").alias("in_customer_id"), F.lit("task").alias("kind"))
    tasks = activity.join(owners, ["in_customer_id", "kind"], "left_semi")
    changes = selected.select(F.when(F.col("is_lead"), "lead").otherwise("customer").alias("entity"), F.col("account_id").alias("id"),
                              F.col("assign_to").alias("old_user_id")) \
        .unionByName(tasks.select(F.lit("task").alias("entity"), F.col("activity_id").alias("id"), F.col("in_user_id").alias("old_user_id")))
    out = run_dir(spark, "handover_accounts")
    for name in ("customer_accounts", "unqualified_leads"):
        write_snapshot(made[name], out, name)
    write_snapshot(update_where(activity, ["in_customer_id", "kind"], owners, {"in_user_id": target["in_user_id"]}), out, "account_activity")
    return changes.withColumn("new_user_id", target["in_user_id"])

"""Owner reassignment: set a new owner on a selected set of accounts.

The selection is made once, as a key set, and applied to each table with a
left join on the key: selected rows get the new values, every other row and
column is left as it was. The target user is a scalar subquery over the
staff table, so no value passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrm.functions.columns import full_name
from fleetcrm.operators.accounts import KEY


def pick_user(staff: DataFrame, condition: Column | None = None, largest: bool = False) -> Column:
    """``struct(in_user_id, name)`` of the staff row with the smallest (or
    largest) id meeting ``condition``, as a scalar subquery."""
    s = staff if condition is None else staff.where(condition)
    row = F.struct("in_user_id", full_name("st_first_name", "st_last_name").alias("name"))
    pick = F.max_by(row, "in_user_id") if largest else F.min_by(row, "in_user_id")
    return s.agg(pick).scalar()


def update_where(df: DataFrame, key: list[str], hits: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``df`` with ``values`` set on rows whose key is in ``hits``; the rest unchanged."""
    flagged = df.join(hits.select(*key).distinct().withColumn("_hit", F.lit(True)), key, "left")
    out = flagged
    for col, value in values.items():
        out = out.withColumn(col, F.when(F.col("_hit"), value).otherwise(F.col(col)))
    return out.select(*df.columns)


def reassign(customers: DataFrame, leads: DataFrame, selected: DataFrame, target: Column,
             as_of: dt.date, tasks: DataFrame | None = None) -> dict[str, DataFrame]:
    """Gives the ``selected`` accounts (``is_lead, account_id``) to ``target``:
    owner and adder become the target, acquisition date ``as_of``; customers
    also get the target's name as account manager, and their tasks (when a
    task table is given) move to the target. Leads' tasks stay.

    Returns the new ``customer_accounts``, ``unqualified_leads`` (and
    ``tasks``) and ``changes``, one row per selected account with its new values.
    """
    sel = selected.select(*KEY).distinct()
    cust_ids = sel.where(~F.col("is_lead")).select(F.col("account_id").alias("in_customer_id"))
    lead_ids = sel.where(F.col("is_lead")).select(F.col("account_id").alias("in_customer_id"))
    user = target["in_user_id"]
    common = {"assign_to": user, "in_added_by": user, "dt_acquired": F.lit(as_of)}
    out = {
        "customer_accounts": update_where(customers, ["in_customer_id"], cust_ids,
                                          {**common, "st_account_manager": target["name"]}),
        "unqualified_leads": update_where(leads, ["in_customer_id"], lead_ids, common),
    }
    if tasks is not None:
        moved = cust_ids.withColumnRenamed("in_customer_id", "in_customer_id")
        out["tasks"] = update_where(tasks, ["in_customer_id"], moved, {"in_user_id": user})
    changes = out["customer_accounts"].join(cust_ids, "in_customer_id", "left_semi").select(
        F.lit(False).alias("is_lead"), F.col("in_customer_id").alias("account_id"), "assign_to", "in_added_by",
        "dt_acquired", "st_account_manager",
    ).unionByName(out["unqualified_leads"].join(lead_ids, "in_customer_id", "left_semi").select(
        F.lit(True).alias("is_lead"), F.col("in_customer_id").alias("account_id"), "assign_to", "in_added_by",
        "dt_acquired", F.lit(None).cast("string").alias("st_account_manager"),
    ))
    out["changes"] = changes
    return out

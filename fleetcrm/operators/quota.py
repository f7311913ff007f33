"""Which past search runs the request limits would have let through, had they been enforced from the start.

A refused run costs nothing, so later decisions depend on earlier ones over all campaigns, and no window can add them up.
But both limits only fill up within a month. If a run is let through, so were the earlier ones of its campaign in that
month, and together they cost less than either limit. Only runs that pass this test are decided one after another; limits
and the number of campaigns bound how many they are, not the number of runs. All totals are then taken in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_before(rows: DataFrame, group: Sequence[str], step: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the earlier rows of the group, 0 if there are none.

    Sums are taken over the steps of a group first (``step`` follows the order, such as the day of a time), then inside
    each step, so no task holds a whole group.
    """
    rows = rows.withColumn("_value", F.coalesce(value, F.lit(0)))
    earlier = Window.partitionBy(*group).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    steps = rows.groupBy(*group, step).agg(F.sum("_value").alias("_total")).select(*group, step, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_steps"))
    inside = Window.partitionBy(*group, step).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0))).join(steps, [*group, step]) \
        .withColumn(name, (F.col("_steps") + F.col("_inside")).cast("bigint")).drop("_value", "_inside", "_steps")


def _decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs in order of time: each is let through while its campaign and its month are below their limits."""
    campaigns, months = Counter(), Counter()
    for runs in batches:
        allowed = []
        for run in runs.itertuples():
            ok = campaigns[run.campaign_id] < run.lead_amount and run.others + months[run.month] < run.cap
            if ok:
                campaigns[run.campaign_id] += run.cost
                months[run.month] += run.cost
            allowed.append(ok)
        yield runs[["run_id", "campaign_id"]].assign(allowed=allowed)


def replay_quota(runs: DataFrame, others: DataFrame, cap: Column) -> DataFrame:
    """Every run with what its campaign and its month had spent before, and whether it is ``allowed``.

    ``runs``: ``run_id``, ``campaign_id``, ``cost``, ``at`` and the campaign's ``lead_amount``. ``others``: further
    requests (``at``, ``n``) that count for the month. ``cap`` gives a month's limit from the column ``month``. An allowed
    run adds its whole cost, even past a limit.
    """
    at = {"day": F.to_date("at"), "month": F.trunc(F.to_date("at"), "month")}
    other = others.select("at", F.col("n").alias("others_n")).withColumns({"is_run": F.lit(False), **at})
    events = runs.withColumns({"is_run": F.lit(True), **at}).unionByName(other, allowMissingColumns=True)
    known = running_before(events, ["month"], "day", ["at", "is_run"], F.col("others_n"), "others").where("is_run") \
        .drop("is_run", "others_n").withColumn("cap", cap)
    known = running_before(known, ["campaign_id", "month"], "day", ["at", "run_id"], F.col("cost"), "own")
    possible = known.where(F.col("own") < F.least("cap", "lead_amount"))
    decided = possible.select("run_id", "campaign_id", "at", "month", "cost", "lead_amount", "others", "cap").repartition(1) \
        .sortWithinPartitions("at", "run_id").mapInPandas(_decide, "run_id long, campaign_id long, allowed boolean")
    all_runs = known.join(decided, ["run_id", "campaign_id"], "left").withColumn("allowed", F.coalesce("allowed", F.lit(False)))
    spent = F.when(F.col("allowed"), F.col("cost"))
    out = running_before(all_runs, ["campaign_id"], "day", ["at", "run_id"], spent, "campaign_requests")
    out = running_before(out, ["month"], "day", ["at", "run_id"], spent, "month_runs")
    return out.select("run_id", "campaign_id", F.col("cost").cast("bigint").alias("cost"), "campaign_requests",
                      (F.col("others") + F.col("month_runs")).alias("month_requests"), "allowed")

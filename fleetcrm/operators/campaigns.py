"""Lead campaigns: charging runs, API usage and quotas, search planning and listings.

Campaign, branch and staff tables are dimensions (tens to thousands of
rows). Joins against them are left to Spark's size-checked broadcast; lists
stored in a campaign row are exploded to rows and joined, never looked up
from Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrm.functions.columns import (
    DEFAULT_KEYWORDS, DEFAULT_MILES, fold, lead_branch, list_with_pos, metres, wall_time,
)
from fleetcrm.sources.place_pages import counted_pages

DEFAULT_API_CAP = 8000
LEAD_ALLOWANCE = 8000
LEADGEN_APP = "leadgen"


def run_costs(pages: DataFrame) -> DataFrame:
    """Per run with a counted page: its campaign, pages, results and cost
    (pages fetched + results returned)."""
    return costs_of(counted_pages(pages))


def costs_of(counted: DataFrame) -> DataFrame:
    """The same for pages already known to count."""
    return counted.groupBy("run_id", "campaign_id").agg(
        F.count("*").alias("pages"), F.sum("n_results").alias("results")
    ).withColumn("cost", F.col("pages") + F.col("results"))


def charge_requests(campaigns: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds ``runs``, ``cost`` and ``new_leads_count`` (stored counter, NULL as
    0, plus the cost) to every campaign. Runs of unknown campaigns are ignored."""
    per = runs.groupBy("campaign_id").agg(F.count("*").alias("runs"), F.sum("cost").alias("cost"))
    out = campaigns.join(per.withColumnRenamed("campaign_id", "id"), "id", "left")
    return out.withColumn("runs", F.coalesce("runs", F.lit(0)).cast("bigint")).withColumn(
        "cost", F.coalesce("cost", F.lit(0)).cast("bigint")
    ).withColumn("new_leads_count", F.coalesce("leads_count", F.lit(0)) + F.col("cost"))


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def next_month(d: dt.date) -> dt.date:
    return (d.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def in_months(ts: Column, first: dt.date, last: dt.date) -> Column:
    """``ts`` within the calendar months ``first`` to ``last``, written as a
    plain range so the Parquet scan can skip row groups."""
    return (ts >= wall_time(dt.datetime.combine(month_start(first), dt.time()))) & (
        ts < wall_time(dt.datetime.combine(next_month(last), dt.time()))
    )


def usage_by_month(usage: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """API requests and rows per calendar month in range (both apps, repeats
    counted, NULL requests skipped)."""
    ts = F.col("dt_acquired").cast("timestamp_ntz")
    return usage.where(in_months(ts, first, last)).groupBy(F.trunc(F.to_date(ts), "month").alias("month")).agg(
        F.sum("api_requests").alias("api_requests"), F.count("*").alias("runs")
    )


def monthly_usage(usage: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every month from ``first`` to ``last`` with its requests and rows; an
    empty month is 0. The calendar is generated by Spark from the two bounds."""
    calendar = usage.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(month_start(first)), F.lit(month_start(last)), F.expr("INTERVAL 1 MONTH")))
        .alias("month")
    )
    return calendar.join(usage_by_month(usage, first, last), "month", "left").select(
        "month",
        F.coalesce("api_requests", F.lit(0)).cast("bigint").alias("api_requests"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
    )


def effective_cap(cap: int | None) -> int:
    """A missing or zero stored cap means the default monthly cap."""
    return cap if cap else DEFAULT_API_CAP


def campaign_quota(campaigns: DataFrame, usage: DataFrame, as_of: dt.date, cap: int | None = None) -> DataFrame:
    """Per campaign: may it run now? Its counter must be below its lead amount
    and this month's API usage below the cap. Usage is one scalar subquery,
    evaluated once, not a join."""
    used = usage.where(in_months(F.col("dt_acquired").cast("timestamp_ntz"), as_of, as_of)).agg(
        F.coalesce(F.sum("api_requests"), F.lit(0)).cast("bigint")
    ).scalar()
    limit = effective_cap(cap)
    leads = F.coalesce("leads_count", F.lit(0))
    return campaigns.select(
        "id", leads.cast("bigint").alias("leads_count"), "lead_amount",
        used.alias("month_usage"), F.lit(limit).cast("bigint").alias("cap"),
    ).withColumn(
        "allowed",
        F.coalesce((F.col("leads_count") < F.col("lead_amount")) & (F.col("month_usage") < F.col("cap")), F.lit(False)),
    )


def remaining_allowance(campaigns: DataFrame, allowance: int = LEAD_ALLOWANCE) -> DataFrame:
    """The monthly lead allowance minus the lead amounts of all campaigns; may be negative."""
    total = F.coalesce(F.sum("lead_amount"), F.lit(0)).cast("bigint")
    return campaigns.agg(total.alias("total_lead_amount")).withColumn(
        "remaining", F.lit(allowance).cast("bigint") - F.col("total_lead_amount")
    )


def expand_campaigns(campaigns: DataFrame, branches: DataFrame, default_keywords=DEFAULT_KEYWORDS,
                     default_miles: int = DEFAULT_MILES) -> DataFrame:
    """One row per campaign, keyword and location: the searches a campaign can run.

    Keywords are URL-decoded and trimmed, locations are branch ids; each keeps
    its 1-based position in the stored list. No keywords means the default
    keywords; no locations means every active branch in id order. The active
    branch list is a scalar subquery (bounded by the branch count), so no
    campaign is crossed with the branch table.
    """
    active = branches.where(F.col("is_active")).agg(F.array_sort(F.collect_list("in_location_id"))).scalar()
    kw_default = F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.lit(k).alias("item"))
                           for i, k in enumerate(default_keywords)])
    kws = list_with_pos("keywords", decode=True)
    locs = F.transform(list_with_pos("location"),
                       lambda s: F.struct(s["pos"].alias("pos"), s["item"].try_cast("bigint").alias("item")))
    loc_default = F.transform("_active", lambda x, i: F.struct((i + 1).alias("pos"), x.alias("item")))
    pairs = campaigns.withColumn("_active", active).select(
        F.col("id").alias("campaign_id"), "cityState",
        F.coalesce("miles", F.lit(default_miles)).alias("miles"),
        F.when(F.size(kws) > 0, kws).otherwise(kw_default).alias("_kws"),
        F.when(F.size(locs) > 0, locs).otherwise(loc_default).alias("_locs"),
    ).select("*", F.explode("_kws").alias("_kw")).select("*", F.explode("_locs").alias("_loc"))
    b = branches.select(F.col("in_location_id").alias("location_id"),
                        F.concat("st_city", F.lit(", "), "st_state_area").alias("_branch_place"))
    target = F.col("cityState")
    return pairs.select(
        "campaign_id", F.col("_kw.pos").cast("int").alias("kw_pos"), F.col("_kw.item").alias("keyword"),
        F.col("_loc.pos").cast("int").alias("loc_pos"), F.col("_loc.item").alias("location_id"), "cityState",
        F.col("miles").cast("int").alias("miles"),
    ).join(b, "location_id", "left").select(
        "campaign_id", "kw_pos", "keyword", "loc_pos", "location_id",
        F.when(target.isNotNull() & (target != ""), target).otherwise(F.col("_branch_place")).alias("search_location"),
        "miles", metres(F.col("miles")).alias("meters"),
    )


def search_ledger(usage: DataFrame, recorded: DataFrame | None = None) -> DataFrame:
    """Searches already run or chosen: distinct folded (location, keyword) and
    miles of the lead-generation app's usage rows, and of searches that were
    recorded before their fetch."""
    done = usage.where(F.col("app") == LEADGEN_APP).select("location", "keyword", "miles")
    if recorded is not None:
        done = done.unionByName(recorded.select("location", "keyword", "miles"))
    return done.select(fold("location").alias("_loc"), fold("keyword").alias("_kw"), F.col("miles").alias("_miles")) \
        .distinct()


def pending_searches(expanded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Expanded searches not yet in the ledger at their radius. A search
    without a location is pending."""
    keyed = expanded.withColumn("_loc", fold("search_location")).withColumn("_kw", fold("keyword")) \
        .withColumn("_miles", F.col("miles"))
    return keyed.join(ledger, ["_loc", "_kw", "_miles"], "left_anti").drop("_loc", "_kw", "_miles")


def next_search(pending: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each active campaign with work left: the first keyword that has a
    pending location, at its last pending location. One aggregate per
    campaign with a partial step, so a campaign with many pairs never sends
    them all to one task."""
    active = campaigns.where(F.col("active") == 1).select(F.col("id").alias("campaign_id"))
    cols = ["kw_pos", "keyword", "loc_pos", "location_id", "search_location", "miles", "meters"]
    best = pending.join(active, "campaign_id", "left_semi").groupBy("campaign_id").agg(
        F.min(F.struct(F.col("kw_pos").alias("_k"), (-F.col("loc_pos")).alias("_l"),
                       F.struct(*cols).alias("row"))).alias("_best")
    )
    return best.select("campaign_id", "_best.row.*").withColumn("lead_location_id", lead_branch("location_id"))


def names_in_list_order(campaigns: DataFrame, list_col: str, dim: DataFrame, dim_key: str, name: Column,
                        out: str) -> DataFrame:
    """Per campaign id: the ids of a stored comma list mapped to names through
    a dimension, in list order, joined by ', '; unknown ids are skipped."""
    items = campaigns.select("id", F.posexplode(list_with_pos(list_col)).alias("_i", "_s")).select(
        "id", F.col("_s.pos").alias("pos"), F.col("_s.item").try_cast("bigint").alias("_key")
    )
    named = items.join(dim.select(F.col(dim_key).alias("_key"), name.alias("_name")), "_key")
    return named.groupBy("id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "_name"))), lambda s: s["_name"]),
                     ", ").alias(out)
    )


def describe_campaigns(campaigns: DataFrame, staff: DataFrame, branches: DataFrame) -> DataFrame:
    """The campaign listing: assignee names, branch cities and decoded
    keywords, each in listed order and joined by ', '."""
    agents = names_in_list_order(campaigns, "assign_to", staff, "in_user_id",
                                 F.concat_ws(" ", "st_first_name", "st_last_name"), "agents")
    cities = names_in_list_order(campaigns, "location", branches, "in_location_id", F.col("st_city"), "cities")
    keywords = F.array_join(F.transform(F.split("keywords", ","), lambda x: F.coalesce(F.try_url_decode(x), x)), ", ")
    return campaigns.join(agents, "id", "left").join(cities, "id", "left").select(
        "id", F.coalesce("agents", F.lit("")).alias("agents"), F.coalesce("cities", F.lit("")).alias("cities"),
        keywords.alias("keyword_list"), F.col("cityState").alias("target"), "lead_amount", "hours", "min", "active",
    )


def pause_spent(campaigns: DataFrame) -> DataFrame:
    """Switches off campaigns whose counter reached their lead amount; every
    other value stays."""
    spent = F.coalesce(F.col("leads_count") >= F.col("lead_amount"), F.lit(False))
    return campaigns.withColumn("active", F.when(spent, F.lit(0)).otherwise(F.col("active")))


def apply_campaign_changes(campaigns: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies a feed of campaign changes, one row each: ``op`` ('add',
    'edit', 'delete'), ``id`` (edits and deletes), ``seq`` (feed order),
    list columns ``assign_to``, ``location``, ``keywords`` as arrays, the
    scalar settings, and ``run_date`` / ``run_clock`` text.

    The last edit per id replaces the stored row. A deleted campaign stays
    deleted whatever edits follow, and edits of unknown ids have no effect.
    Adds get the next ids after the largest stored id, in feed order, with
    ``active = 1``. Lists are stored comma-joined as they are and the run
    date and time merge into one timestamp.
    """
    from fleetcrm.operators.keys import assign_dense_ids

    changed = changes.where(F.col("op").isin("edit", "delete")).groupBy("id").agg(
        F.max_by(F.struct(*[c for c in changes.columns if c != "id"]), F.struct(F.col("op") == "delete", "seq")).alias("_c")
    ).select("id", "_c.*")
    kept = campaigns.join(changed.select("id"), "id", "left_anti")
    adds = changes.where(F.col("op") == "add").drop("id")
    start = campaigns.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    adds = assign_dense_ids(adds, ["seq"], start, "id").withColumn("active", F.lit(1)) \
        .withColumn("leads_count", F.lit(None).cast("bigint"))
    edits = changed.where(F.col("op") == "edit").join(campaigns.select("id", "leads_count"), "id")

    def stored(df: DataFrame) -> DataFrame:
        run_time = F.try_to_timestamp(F.concat_ws(" ", "run_date", "run_clock"), F.lit("yyyy-MM-dd HH:mm"))
        return df.select(
            F.col("id").cast("bigint").alias("id"),
            F.array_join("assign_to", ",").alias("assign_to"),
            F.array_join("location", ",").alias("location"),
            F.array_join("keywords", ",").alias("keywords"),
            "cityState", "miles", "hours", "min", F.col("active").cast("int").alias("active"),
            "lead_amount", "leads_count",
            run_time.cast("timestamp_ntz").alias("run_time"),
        )

    return kept.unionByName(stored(edits)).unionByName(stored(adds))

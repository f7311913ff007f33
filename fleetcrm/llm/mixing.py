"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times it is expected in the mix. Of all
rates that give each source its target of words, these are the closest to the
documents' prior rates in relative entropy. They have the form
``prior * exp(tilt of the source * words)``, cut at the most copies allowed: where a
source has to grow, long documents are repeated first, and where it has to shrink,
they go first. Newton iterations on the convex dual find the tilts, each a
distributed sum over all documents. The rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcrm.llm.text import WORD_PATTERN
from fleetcrm.session import run_dir

#: Documents of one source and size are counted off in parts of about this many.
PART = 20_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def count_words(text: Column) -> Column:
    """How many words a text has (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def word_targets(sizes: DataFrame, weight: Column, most: float = 3.0) -> DataFrame:
    """Adds ``target``: the words each source should give, by ``weight``, from the sum of all ``source_size``.

    A target stops at ``most`` times the source's size, and the excess goes to the
    other sources by weight until none is above. One row for each source.
    """
    stops = sizes.withColumn("_weight", weight.cast("double")).withColumn("_stop", most * F.col("source_size"))
    total = float(stops.agg(F.sum("source_size")).first()[0] or 0)
    level, stopped = 0.0, -1
    while True:
        above = F.col("_weight") * level >= F.col("_stop")
        n, used, open_weight = stops.agg(F.count_if(above), F.sum(F.when(above, F.col("_stop"))), F.sum(F.when(~above, F.col("_weight")))).first()
        if n == stopped or not open_weight:
            break
        level, stopped = max(level, (total - (used or 0.0)) / open_weight), n
    return stops.withColumn("target", F.least(F.col("_weight") * level, F.col("_stop"))).drop("_weight", "_stop")


def balance(groups: DataFrame, targets: DataFrame, most: float = 3.0, tolerance: float = 1e-6, rounds: int = 100) -> DataFrame:
    """Adds ``rate`` to ``groups`` (source, size, prior, documents), so that each source's words meet its ``target``.

    Newton's method runs on the dual of all sources at once. Their constraints share
    no document, so the Hessian is diagonal and each source steps by its own sums.
    Steps are taken on the logarithm of the words, which is nearly straight, and stay
    between the tilts known to give too few and too many. Sources join by ``<=>``, so
    NULL is a source like any other.
    """
    words = F.col("size") * F.col("documents")
    unknown = F.lit(None).cast("double")
    tilts = _stored(targets.select(F.col("source").alias("_source"), "target", F.lit(0.0).alias("_tilt"), unknown.alias("_low"), unknown.alias("_high")), "tilts")
    same = F.col("source").eqNullSafe(F.col("_source"))
    free = F.col("prior") * F.exp(F.least(F.col("_tilt") * F.col("size"), F.lit(100.0)))
    state = ["_source", "target", "_tilt", "_low", "_high"]
    for _ in range(rounds):
        sums = groups.where("size > 0").join(tilts, same).groupBy(*state).agg(
            F.sum(words * F.least(free, F.lit(most))).alias("_taken"), F.sum(F.when(free < most, words * free * F.col("size")).otherwise(0.0)).alias("_slope"))
        short = F.col("_taken") < F.col("target")
        bounds = sums.withColumn("_low", F.when(short, F.col("_tilt")).otherwise(F.col("_low"))).withColumn("_high", F.when(short, F.col("_high")).otherwise(F.col("_tilt")))
        newton = F.col("_tilt") + F.when(F.col("_slope") > 0, F.ln(F.col("target") / F.col("_taken")) * F.col("_taken") / F.col("_slope"))
        middle = (F.col("_low") + F.col("_high")) / 2
        inside = (newton > F.coalesce("_low", F.lit(float("-inf")))) & (newton < F.coalesce("_high", F.lit(float("inf"))))
        met = F.abs(F.col("_taken") - F.col("target")) <= tolerance * F.col("target")
        new = F.when(~met, F.coalesce(F.when(inside, newton), middle)).otherwise(F.col("_tilt"))
        moved = bounds.select("_source", "target", F.coalesce(new, "_tilt").alias("_tilt"), "_low", "_high", F.coalesce(new != F.col("_tilt"), F.lit(False)).alias("_moved"))
        tilts = _stored(moved, "tilts")
        if not tilts.where("_moved").head(1):
            break
    rate = F.when(F.col("target") > 0, F.least(free, F.lit(most))).otherwise(0.0)
    return groups.join(tilts.select(*state), same).withColumn("rate", rate).drop("_source", "_tilt", "_low", "_high")


def whole_copies(groups: DataFrame, most: int = 3) -> DataFrame:
    """One row for each source, size and prior with ``copies``: how many copies its documents get together.

    Running sums of the rates, from long to short, are rounded, so no size is off by
    a copy or more. What a source is then over or short in words is made up by one
    size of each power of two, again from long to short.
    """
    same = ["source", "size", "prior"]
    # A source has no more rows here than its texts have different lengths, and the sum runs over them without holding them.
    longest_first = Window.partitionBy("source").orderBy(F.desc("size"), "prior")
    until = F.round(F.sum(F.col("rate") * F.col("documents")).over(longest_first.rowsBetween(Window.unboundedPreceding, 0)))
    rounded = groups.where("size > 0").withColumn("_until", until)
    copies = F.col("_until") - F.coalesce(F.lag("_until").over(longest_first), F.lit(0.0))
    rounded = rounded.withColumn("copies", F.greatest(F.lit(0), F.least(copies, F.col("documents") * most)).cast("long")).drop("_until")
    rounded = _stored(rounded, "rounded")

    entry = F.struct("documents", "size", "prior", "copies")
    classes = rounded.groupBy("source", F.floor(F.log2("size")).alias("_class")).agg(
        F.max(entry).alias("x"), F.max("target").alias("_target"), F.sum(F.col("copies") * F.col("size")).alias("_words"))
    lists = classes.groupBy("source").agg((F.max("_target") - F.sum("_words")).alias("_left"), F.reverse(F.array_sort(F.collect_list(F.struct("_class", "x")))).alias("xs"))
    start = F.struct(F.col("_left").alias("left"), F.array().cast("array<bigint>").alias("more"))

    def make_up(state: Column, c: Column) -> Column:
        x = c["x"]
        more = F.greatest(-x["copies"], F.least(F.round(state["left"] / x["size"]).cast("long"), x["documents"] * most - x["copies"]))
        return F.struct((state["left"] - more * x["size"]).alias("left"), F.concat(state["more"], F.array(more)).alias("more"))

    made = lists.select("source", F.explode(F.arrays_zip("xs", F.aggregate("xs", start, make_up)["more"].alias("more"))).alias("z"))
    more = made.select(F.col("source").alias("_source"), F.col("z.xs.x.size").alias("_size"), F.col("z.xs.x.prior").alias("_prior"), F.col("z.more").alias("_more"))
    on = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & F.col("prior").eqNullSafe(F.col("_prior"))
    return rounded.join(more, on, "left").select(*same, "documents", (F.col("copies") + F.coalesce("_more", F.lit(0))).alias("copies"))


def mix(docs: DataFrame, targets: DataFrame, key: str = "doc_id", most: int = 3) -> DataFrame:
    """Adds ``copies`` to every row of ``docs`` (with ``source``, ``size`` and optionally a ``prior`` rate).

    Copies of one source, size and prior differ by at most one; who gets the extra
    copy is settled by a hash of the key, so reruns agree. Documents without words
    get none. Other columns stay; an empty table stays empty.
    """
    docs = docs.drop("copies") if "prior" in docs.columns else docs.drop("copies").withColumn("prior", F.lit(1.0))
    same = ["source", "size", "prior"]
    groups = _stored(docs.groupBy(*same).agg(F.count("*").alias("documents")), "sizes")
    plan = _stored(whole_copies(balance(groups, targets, most), most), "copies").withColumnRenamed("documents", "_documents")
    part = F.pmod(F.xxhash64(F.lit("part"), key), F.ceil(F.col("_documents") / PART)).alias("_part")

    def matched(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
        renamed = right.select(*(F.col(c).alias(f"_r_{c}") if c in columns else F.col(c) for c in right.columns))
        on = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in columns]
        return left.join(renamed, on, "left").drop(*(f"_r_{c}" for c in columns))

    planned = matched(docs, plan, same).withColumn("_part", part)
    counts = planned.groupBy(*same, "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*same).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*same, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*same, "_part").orderBy(F.xxhash64(F.lit("copy"), key), key))
    placed = matched(planned.withColumn("_place", place), before, [*same, "_part"])
    base = F.floor(F.col("copies") / F.col("_documents"))
    extra = (F.col("_before") + F.col("_place") <= F.col("copies") - base * F.col("_documents")).cast("long")
    return placed.withColumn("copies", F.coalesce(base + extra, F.lit(0)).cast("long")).drop("_part", "_place", "_before", "_documents")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents so that sources, in order of their names, weigh 5, 2, 1, 5, 2, 1 and so on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = _stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "word_counts")
    return mix_by_weight(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mix_by_weight(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Mixes rows (doc_id, source, size) with ``weights`` repeating over the sources in order of their names, NULL last."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source, so numbering them in one task is cheap.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ordered = _stored(sources.withColumn("_w", weight), "sources")
    targets = _stored(word_targets(ordered, F.col("_w"), most).drop("_w"), "targets")
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return mix(sized, targets, most=most).join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Only keys, sources and sizes go through the balancing. Rows that share all three are taken equally often.
    """
    named = docs.withColumn("_size", count_words(F.col(text)))
    slim = _stored(named.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.col("_size").alias("size")), "word_counts")
    taken = mix_by_weight(slim).groupBy("doc_id", "source", "size").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = taken.select(F.col("doc_id").alias("_key"), F.col("source").alias("_source"), F.col("size").alias("_taken_size"), "_copies")
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(source).eqNullSafe(F.col("_source")) & (F.col("_size") == F.col("_taken_size"))
    return named.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)

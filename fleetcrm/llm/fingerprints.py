"""SimHash document fingerprints and the search for fingerprints that differ in a few bits.

Words are the terms. Each occurrence weighs its length less one, so that the
short words all texts share count little. A term's 64-bit hash votes with that
weight for or against each fingerprint bit. Texts that share most of their words
agree in most bits, unrelated texts in about half.
All of it is column expressions, so Spark runs no Python on the executors.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcrm.session import run_dir

BITS = 64
SEPARATORS = r"[\x20\x09-\x0D]+"
#: Longer words weigh no more than words of this length.
LONG_WORD = 16
#: One long adds the votes for bit i in its lower half and for bit i + 32 in its upper half. A text's weights add up to less than its length, so neither overflows.
HALF = 32
_BOTH = (1 << HALF) + 1
_LOW = (1 << HALF) - 1


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text", to: str = "fingerprint") -> DataFrame:
    """One row for every row of ``docs``: its ``keys`` and the 64-bit fingerprint of its whole text as a long.

    A text without words of two letters (or NULL) gets 0. Repeated rows each stay. The votes are
    added up where the text is read, so only 32 numbers a text are shuffled.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS)
    each = docs.select(F.monotonically_increasing_id().alias("_row"), *keys, words.alias("_words")).select("_row", *keys, F.explode("_words").alias("_word"))
    hashed = each.select("_row", *keys, F.xxhash64("_word").alias("_h"), F.greatest(F.least(F.length("_word"), F.lit(LONG_WORD)) - 1, F.lit(0)).cast("long").alias("_w"))
    votes = hashed.groupBy("_row", *keys).agg(F.sum("_w").alias("_n"), *(
        F.sum(F.shiftrightunsigned("_h", bit).bitwiseAND(F.lit(_BOTH)) * F.col("_w")).alias(f"_v{bit}") for bit in range(HALF)))

    def sign(bit: int) -> Column:
        v = F.col(f"_v{bit % HALF}")
        count = v.bitwiseAND(F.lit(_LOW)) if bit < HALF else F.shiftrightunsigned(v, HALF)
        return F.when(count * 2 > F.col("_n"), F.lit((1 << bit) - ((bit == BITS - 1) << BITS))).otherwise(F.lit(0)).cast("long")

    return votes.select(*keys, reduce(Column.bitwiseOR, map(sign, range(BITS))).alias(to))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """All pairs (query, found, distance) of different fingerprints at most ``radius`` bits apart.

    The bits are cut into ``radius`` + 2 blocks. At most ``radius`` of them can
    differ, so two blocks are equal; one table for each two blocks holds the
    fingerprints under those blocks' bits, and equal keys are compared in full.
    Equal and NULL fingerprints are looked up once.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[j]) - 1) ^ ((1 << edges[j - 1]) - 1) for j in range(1, blocks + 1)]

    def signed(x: int) -> int:
        return x - (1 << BITS) if x >> (BITS - 1) else x

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(k).alias("table"), F.col(name).bitwiseAND(F.lit(signed(a | b))).alias("bits"))
                for k, (a, b) in enumerate(combinations(masks, 2))]
        return df.select(F.col(column).alias(name)).dropna().distinct().withColumn("key", F.explode(F.array(*keys)))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    pairs = tables(queries, "query").join(tables(prints, "found"), "key").where((distance <= radius) & (distance > 0))
    return pairs.select("query", "found", distance.alias("distance")).distinct()


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the row that follows in order of ``key`` (after the last: the first).

    Rows are dealt into ranges of the key. The first rows of each range are also
    put at the end of the range before, so each range finds its successors alone.
    Rows with a NULL key come first; rows of one key are ordered by the columns.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(place, [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    edges = F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts)))).cast("array<bigint>")
    ranged = docs.withColumn("_place", place).withColumn("_range", F.size(F.filter(edges, lambda e: e <= place)))
    # One row for each range.
    firsts = sorted(ranged.groupBy("_range").agg(F.min("_place")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    if not before:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    target = reduce(lambda other, pair: other.when(F.col("_place") == pair[0], pair[1]), list(before.items())[1:],
                    F.when(F.col("_place") == next(iter(before)), before[next(iter(before))]))
    repeated = ranged.where(F.col("_place").isin(list(before))).withColumn("_range", target).withColumn("_repeated", F.lit(1))
    order = Window.partitionBy("_range").orderBy("_repeated", "_place", *columns)
    both = ranged.withColumn("_repeated", F.lit(0)).unionByName(repeated)
    found = both.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return found.where("_repeated = 0").drop("_range", "_repeated", "_place")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last quarter replaced by the start of the next document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    both = with_next(docs, "doc_id", ["text"]).select("doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    each = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("is_edited", "text"))
    keys = ["doc_id", "n_chars", "edited_sha256"]
    prints = fingerprints(each, [*keys, "is_edited"])
    # Repeated rows have equal texts and so equal fingerprints; they are counted and come back as often.
    one = prints.groupBy(*keys).agg(F.max(F.when(F.col("is_edited") == 0, F.col("fingerprint"))).alias("print"),
                                    F.max(F.when(F.col("is_edited") == 1, F.col("fingerprint"))).alias("edited_print"), F.count("*").alias("times"))
    path = run_dir(spark, "fingerprints")
    one.withColumn("times", F.explode(F.array_repeat(F.lit(1), (F.col("times") / 2).cast("int")))).write.parquet(path)
    followed = with_next(spark.read.parquet(path), "doc_id", ["edited_sha256", "print"])

    def written(column: str) -> Column:
        return F.lower(F.lpad(F.hex(column), BITS // 4, "0"))

    return followed.select(
        *keys, written("print").alias("fingerprint"), written("edited_print").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )

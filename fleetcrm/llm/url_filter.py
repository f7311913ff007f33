"""URL filtering by host and path rules through a Bloom filter cascade.

The first filter of a cascade holds the listed keys. The second holds the keys
of the corpus that the first wrongly accepts, the third the listed keys that the
second wrongly accepts, and so on until nothing is wrong. Over the keys it was
built for a cascade answers membership exactly, so the corpus is filtered without
a join, however long the lists are. One cascade tells which keys are listed, a
second one which of the listed keys are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the corpus filter: host, start of the path, verdict.
CORPUS_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: The most bytes of hashed rules that are collected for the filters; longer lists are joined instead.
MOST_BYTES = 256 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty where there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


@dataclass
class Bloom:
    bits: np.ndarray
    hashes: int
    level: int

    @classmethod
    def sized(cls, keys: int, wrong: float, level: int) -> Bloom:
        """An empty filter for so many keys that wrongly accepts this share of others."""
        n = max(64, int(np.ceil(max(keys, 1) * -np.log(wrong) / np.log(2) ** 2)))
        return cls(np.zeros(-(-n // 8), np.uint8), max(1, round(-np.log2(wrong))), level)

    def _at(self, a: np.ndarray, b: np.ndarray, i: int) -> np.ndarray:
        """The i-th bit of each key, from its two hashes; every level has bits of its own."""
        x = a.astype(np.uint64) + np.uint64(self.level * 64 + i + 1) * (b.astype(np.uint64) | np.uint64(1))
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ (x >> np.uint64(29))) % np.uint64(8 * len(self.bits))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        for i in range(self.hashes):
            at = self._at(a, b, i)
            np.bitwise_or.at(self.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.ones(len(a), bool)
        for i in range(self.hashes):
            at = self._at(a, b, i)
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


@dataclass
class Cascade:
    levels: list[Bloom] = field(default_factory=list)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Membership of keys given by their two hashes: a key is out at the first even filter that lacks it, in at the first odd one."""
        answer, open_ = np.zeros(len(a), bool), np.arange(len(a))
        for i, level in enumerate(self.levels):
            inside = level.holds(a[open_], b[open_])
            answer[open_[~inside]] = i % 2 == 1
            open_ = open_[inside]
        answer[open_] = len(self.levels) % 2 == 1
        return answer


def key_hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes of a key."""
    return [F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b")]


def _hash_lists(keys: str) -> list[Column]:
    return [F.transform(keys, lambda k: F.xxhash64(F.lit(1), k)), F.transform(keys, lambda k: F.xxhash64(F.lit(2), k))]


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for every ``key`` of ``universe`` and ``listed``.

    The first filter holds the listed keys and is precise enough that about as many
    others pass. The whole universe goes through it where it is read; only what passes
    is compared with the list and collected, to go into the next filters.
    """
    inside = listed.select("key").dropna().distinct().select(*key_hashes(F.col("key")))
    here = inside.toPandas()
    if not len(here):
        return Cascade()
    keys = universe.select("key").dropna().select(*key_hashes(F.col("key")))
    n = keys.agg(F.approx_count_distinct("a")).first()[0]
    mine = (here["a"].to_numpy(), here["b"].to_numpy())
    first = Bloom.sized(len(here), min(0.5, len(here) / max(n, 1) / 2 ** 0.5), 0)
    first.add(*mine)

    @F.pandas_udf("boolean")
    def passes(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(first.holds(a.to_numpy(), b.to_numpy()))

    wrong = keys.where(passes("a", "b")).distinct().join(inside, ["a", "b"], "left_anti").toPandas()
    cascade, theirs = Cascade([first]), (wrong["a"].to_numpy(), wrong["b"].to_numpy())
    while len(theirs[0]):
        level = Bloom.sized(len(theirs[0]), 0.5, len(cascade.levels))
        level.add(*theirs)
        cascade.levels.append(level)
        left = level.holds(*mine)
        mine, theirs = theirs, (mine[0][left], mine[1][left])
    return cascade


def candidate_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All keys that a rule for this URL could have: every parent domain with every start of the path of a listed length, longest first."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, F.lit("\n"), p))))
    longest = F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), F.instr(k, "\n").alias("m"), k.alias("key")))
    return F.transform(F.array_sort(longest), lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow", most_bytes: int = MOST_BYTES) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if
    the URL's path starts with the rule's; the longest fitting rule decides (of
    equally long ones that with the longer path; block, if a rule is listed with both verdicts). URLs
    that fit no rule, NULL and malformed ones get ``otherwise`` and a NULL rule.
    Repeated pages and other columns stay; those named like the new ones are replaced.
    """
    listed = rules.dropna().select(F.concat("host", F.lit("\n"), "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = [r[0] for r in listed.select("n").distinct().orderBy("n").collect()]
    judged = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    judged = judged.withColumn("_keys", candidate_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>"))
    blocked = listed.where("verdict = 'block'")
    if 16 * listed.count() > most_bytes:
        return _judge_by_join(judged, listed, otherwise)
    any_rule = build_cascade(listed, judged.select(F.explode("_keys").alias("key")))
    any_block = build_cascade(blocked, listed)

    @F.pandas_udf("struct<at:int,block:boolean>")
    def first_rule(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        sizes = a.map(len).to_numpy()
        row = np.repeat(np.arange(len(a)), sizes)
        a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (a, b))
        hits = np.flatnonzero(any_rule.holds(a, b))
        rows, first = np.unique(row[hits], return_index=True)
        at, block = np.full(len(sizes), -1, np.int32), np.zeros(len(sizes), bool)
        at[rows] = hits[first] - (np.cumsum(sizes) - sizes)[rows]
        block[rows] = any_block.holds(a[hits[first]], b[hits[first]])
        return pd.DataFrame({"at": at, "block": block})

    found = judged.withColumn("_found", first_rule(*_hash_lists("_keys")))
    rule = F.when(F.col("_found.at") >= 0, F.translate(F.get("_keys", F.col("_found.at")), "\n", ""))
    verdict = F.when(rule.isNull(), otherwise).when(F.col("_found.block"), "block").otherwise("allow")
    return found.withColumn("rule", rule).withColumn("verdict", verdict).drop("_keys", "_found")


def _judge_by_join(judged: DataFrame, listed: DataFrame, otherwise: str) -> DataFrame:
    """The same verdicts for lists too long to send to every worker."""
    verdicts = listed.groupBy("key").agg(F.max(F.when(F.col("verdict") == "block", "block").otherwise("allow")).alias("_verdict"))
    urls = judged.select("host", "path", "_keys").distinct()
    hits = urls.select("host", "path", F.posexplode("_keys").alias("_at", "key")).join(verdicts, "key")
    best = hits.groupBy("host", "path").agg(F.min(F.struct("_at", "key", "_verdict")).alias("_best"))
    return judged.join(best, ["host", "path"], "left").withColumn("rule", F.translate("_best.key", "\n", "")) \
        .withColumn("verdict", F.coalesce("_best._verdict", F.lit(otherwise))).drop("_keys", "_best")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the corpus rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(CORPUS_RULES, ["host", "path", "verdict"])).drop("url")

"""Training-data operators against brute force, round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetcrm.llm import (
    byte_bpe, fingerprints, language, mixing, near_duplicates, neighbours, ngram_model, quality, repeats, url_filter,
)
from fleetcrm.operators.key_filter import with_possible
from fleetcrm.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, score double"
WORDS = [f"w{i}" for i in range(300)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, repeats, empty, NULL and very long ones, and a repeated row."""
    draw = random.Random(5)
    out = []
    for size in (1, 3, 9, 12, 30, 80, 200):
        base = [draw.choice(WORDS) for _ in range(size)]
        for _ in range(6):
            text = list(base)
            for _ in range(draw.randint(0, max(1, size // 25))):
                text[draw.randrange(size)] = draw.choice(WORDS)
            out.append(" ".join(text))
    out += [None, "", " \n ", "Ab c", "aB c", "ab" * 300, "é" * 200, " ".join(draw.choice(WORDS) for _ in range(20000)), "x  y\t z "]
    return [(i, text, "en", ("a", "b", None)[i % 3], 0.5) for i, text in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_mix_meets_its_targets(spark, docs, rows):
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    got = mixing.mix_by_weight(sized).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    assert all(r["size"] == len(words(rows[r["doc_id"]][1])) and 0 <= r["copies"] <= 3 for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    # The longest document holds most words, so a source may miss its target by a part of it.
    assert all(abs(taken[s] - t) <= 20000 / 2 for s, t in target.items())
    assert mixing.mix_by_weight(sized.limit(0)).count() == 0
    assert set(mixing.mixed_documents(docs).columns) == set(docs.columns)


def test_rates_are_tilted_by_length(spark):
    sizes = [1, 2, 5, 9, 30, 31, 400]
    groups = spark.createDataFrame([(s, n, 1.0 + (n == 9), 3) for s in ("grow", "shrink", None) for n in sizes], "source string, size long, prior double, documents long")
    words = 3 * sum(sizes)
    targets = spark.createDataFrame([("grow", 1.7 * words), ("shrink", 0.2 * words), (None, 0.0)], "source string, target double")
    rates = {}
    for r in mixing.balance(groups, targets).collect():
        rates.setdefault(r["source"], {})[r["size"]] = r["rate"]
    for source, share in (("grow", 1.7), ("shrink", 0.2)):
        found = rates[source]
        assert 3 * sum(n * rate for n, rate in found.items()) == pytest.approx(share * words, rel=1e-5)
        tilts = [np.log(rate / (1 + (n == 9))) / n for n, rate in found.items() if rate < 3]
        assert len(tilts) >= 5 and tilts == pytest.approx([tilts[0]] * len(tilts))
    assert set(rates[None].values()) == {0.0}


def test_a_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(30000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("key like '%77'")
    cascade = url_filter.build_cascade(listed, universe.union(universe))
    keys = universe.select("key", *url_filter.key_hashes(F.col("key"))).toPandas()
    assert len(cascade.levels) > 1
    assert set(keys["key"][cascade.holds(keys["a"].to_numpy(), keys["b"].to_numpy())]) == {r[0] for r in listed.collect()}


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://example.net/de/", "http://x.org/fr/a#b", "http://x.org/en/", "http://net", "no url", None, "http://m.example.com/de/1", "http://badnet/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(url_filter.CORPUS_RULES, ["host", "path", "verdict"])
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    want = [("example.net/en/", "allow"), ("net/", "block"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("example.com/de/", "block"), (None, "allow")]
    assert got == dict(enumerate(want))
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules, most_bytes=0).collect()} == got
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    kinds = {"aa": ["the", "and", "ing", "er"], "bb": ["ção", "que", "ão", "os"]}
    texts = [(k, " ".join(draw.choice(v) + draw.choice(v) for _ in range(40))) for k, v in kinds.items() for _ in range(30)]
    model = language.train([t for _, t in texts], [k for k, _ in texts])
    frame = spark.createDataFrame([*texts, (None, None), (None, ""), (None, "12 34")], "lang_pred string, text string")
    got = {r["text"]: r["lang_pred"] for r in language.identify(frame, model).collect()}
    assert all(got[t] == k for k, t in texts) and got[None] == got[""] == got["12 34"] == "und"
    assert language.identify(frame, language.train([], [])).where("lang_pred <> 'und'").count() == 0


def test_ngram_probabilities_add_up(spark, docs, rows):
    model = ngram_model.train(docs)
    tokens = Counter(w for r in rows for w in [*words(r[1]), None])
    assert (model.tokens, model.words) == (sum(tokens.values()), len(tokens))
    known = [ngram_model.word_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w.encode())]))[0][0] for w in tokens if w]
    every = np.array([*known, ngram_model.END, 99], np.uint64)
    for context in (known[0], np.uint64(99)):
        pairs = np.stack([np.full(len(every), context), every], 1).ravel()
        log_p, _ = ngram_model.log_probabilities(model, pairs, np.arange(0, len(pairs) + 1, 2))
        assert (10 ** log_p[1::2]).sum() == pytest.approx(1)
    scored = {r["doc_id"]: r for r in ngram_model.score(docs, model).collect()}
    assert all(scored[r[0]]["n_tokens"] == scored[r[0]]["n_known"] == len(words(r[1])) + 1 for r in rows)
    assert ngram_model.score(docs, ngram_model.train(docs.limit(0))).where("n_known > 0").count() == 0


@pytest.mark.parametrize("size,similarity", [(3, (90, 100)), (5, (80, 100))])
def test_near_duplicates_match_all_pairs(docs, rows, size, similarity):
    sets = {r[0]: frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if (w := words(r[1])) else frozenset() for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and similarity[1] * both >= similarity[0] * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, size, similarity)
    assert sorted(map(tuple, got.collect())) == [(i, len(sets[i]), group[i]) for i in sets]


def test_large_sets_are_told_apart_by_their_sketch():
    rng = np.random.default_rng(3)
    both, x, y = (rng.integers(1, 1 << 48, n).astype(np.uint64) for n in (3000, 2000, 5500))
    x, y = np.concatenate([both, x]), np.concatenate([both, y])
    apart = near_duplicates._apart(near_duplicates._outline(x), near_duplicates._outline(y))
    # Never above the true difference, and far above what four fifths in common allow.
    assert 0.2 / 1.8 * (len(x) + len(y)) < apart <= 7500


def test_possible_matches_include_all_matches(spark):
    rows = with_possible(spark.range(5000), spark.range(0, 5000, 50), ["id"], "possible").where("possible")
    assert rows.where("id % 50 = 0").count() == 100 and rows.count() < 120


def test_sets_are_made_from_little_text_at_a_time():
    column = pa.array([" ".join(f"w{i}x{j}" for j in range(500)) for i in range(1000)])
    tracemalloc.start()
    made = sum(b - a for a, b, *_ in near_duplicates._each_sets(column, 5))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert made == 1000 and most < 24 << 20


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_copies_do_not_meet_in_one_task(spark):
    copies = spark.range(400).repartition(4).select(F.col("id").alias("doc_id"), F.lit("one text that all of them share").alias("text"))
    assert near_duplicates.near_duplicate_groups(copies).where("component_id = 0").count() == 400
    sets = spark.read.parquet(max(glob.glob(os.path.join(shared_dir(spark), "runs", "sets-*")), key=os.path.getmtime))
    together = sets.where("doc is not null").groupBy(F.input_file_name()).count()
    assert together.agg(F.max("count")).first()[0] <= 200


def test_quality_learns_from_labels(spark):
    draw = random.Random(1)
    good = [" ".join(draw.choice(WORDS) for _ in range(120)) for _ in range(60)]
    bad = ["$$ ".join(draw.choice(WORDS).upper() for _ in range(120)) for _ in range(60)]
    model = quality.train([t for pair in zip(good[:50], bad[:50]) for t in pair], [1, 0] * 50)
    frame = spark.createDataFrame([(t, k) for k, texts in ((1, good[50:]), (0, bad[50:])) for t in texts] + [(None, -1), ("", -1)], "text string, label int")
    got = quality.score(frame, model).collect()
    assert all((r["score"] >= 0.5) == r["label"] for r in got if r["label"] >= 0) and all(0 <= r["score"] <= 1 for r in got)


def test_byte_bpe_agrees_with_tiktoken(docs, rows):
    import tiktoken

    vocabulary = byte_bpe.read_ranks(byte_bpe.default_ranks())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect():
        assert np.frombuffer(bytes(r["token_ids"]), "<u4").tolist() == other.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(400, 16)).round(2)
    points[50:90] = points[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in (0, 100, 200, 300):
        apart = np.sqrt(((points - points[q]) ** 2).sum(1))
        apart[q] = np.inf
        hits += len(set(np.lexsort((np.arange(400), apart))[:10].tolist()) & set(got[q]))
    assert hits >= 38 and got[0] == list(range(50, 60)) and set(got) == {0, 100, 200, 300}


@pytest.mark.parametrize("length", [100, 320])
def test_repeats_match_brute_force(spark, docs, rows, length):
    seen, want = set(), {}
    for key, text, *_ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(raw[i:i + length])
        want[key] = hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest(), sum(gone), -key
    got = repeats.remove_repeats(docs.withColumn("part", -F.col("doc_id")), length).collect()
    assert {r["doc_id"]: (hashlib.sha256(bytes(r["kept"])).hexdigest(), r["n_removed"], r["part"]) for r in got} == want
    twice = repeats.remove_repeats(spark.createDataFrame([rows[-2]] * 2, DOCS)).collect()
    assert sorted(r["n_removed"] for r in twice) == [0, len(rows[-2][1])]


def test_cut_texts_lose_split_characters_only(spark):
    cases = [("a\ufffdb\0b\0a é".encode(), "a\ufffdb\0b\0a é"), ("é".encode()[1:] + "x\ufffd".encode() + "中".encode()[:2], "x\ufffd"), (b"", "")]
    got = spark.createDataFrame([(i, bytearray(raw)) for i, (raw, _) in enumerate(cases)], "i int, kept binary").select("i", repeats.as_text(F.col("kept")).alias("t"))
    assert {r["i"]: r["t"] for r in got.collect()} == {i: text for i, (_, text) in enumerate(cases)}


def test_a_mix_keeps_columns_named_like_its_own(spark, docs):
    sized = docs.select("doc_id", "source", F.lit(5).cast("long").alias("size"), F.lit("mine").alias("documents"), F.lit("old").alias("copies"))
    targets = sized.groupBy("source").agg((F.sum("size") * 1.0).alias("target"))
    got = mixing.mix(sized, targets).collect()
    assert {(r["documents"], r["copies"]) for r in got} == {("mine", 1)}


def test_fingerprints_and_their_search(spark, docs, rows):
    got = {r["text"]: r["fingerprint"] for r in fingerprints.fingerprints(docs.withColumn("again", F.col("text")), ["again"]).withColumnRenamed("again", "text").collect()}
    assert len(got) == len({r[1] for r in rows}) and got[None] == got[""] == 0
    draw = random.Random(4)
    prints = [draw.getrandbits(64) - (1 << 63) for _ in range(60)]
    prints += [p ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for p in prints]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = {(a, b) for a in set(prints) for b in set(prints) if 0 < bin((a ^ b) & ((1 << 64) - 1)).count("1") <= 3}
    assert {(r["query"], r["found"]) for r in fingerprints.near_fingerprints(frame, frame).collect()} == want


def test_next_row_across_ranges(docs):
    got = fingerprints.with_next(docs.select("doc_id"), "doc_id", ["doc_id"]).collect()
    n = len(got)
    assert {r[0]: r[1] for r in got} == {i: (i + 1) % n for i in range(n)}
    assert fingerprints.with_next(docs.select("doc_id").limit(0), "doc_id", ["doc_id"]).count() == 0

"""Backtracking BPE against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetcrm.llm import merge_bpe

SCRAPS = [" ", "  ", "\n", "\t", "a", "aa", "ab", "the", "ing", "12", "é", "中", "😀", "<|endoftext|>", "'s", "'ll", "!?", "\x85", "\xa0", "\x00", "Ġ"]


@pytest.fixture(scope="module")
def source():
    return merge_bpe.read_tokenizer(merge_bpe.default_tokenizer())


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    mixed = ["".join(draw.choices(SCRAPS, k=draw.randint(1, 30))) for _ in range(3000)]
    narrow = ["".join(draw.choices("abAB ", k=draw.randint(1, 40))) for _ in range(3000)]
    return [*mixed, *narrow, "", None, "ab" * 3000, " ".join(draw.choices(SCRAPS, k=20000)), "same", "same"]


def test_encoding_equals_the_library_and_decodes_back(spark, source, texts):
    docs = spark.createDataFrame([(i, t, "old", 7) for i, t in enumerate(texts)], "doc_id int, text string, decoded string, part int")
    got = merge_bpe.decode(merge_bpe.encode(docs, source), source).orderBy("doc_id").collect()
    want = Tokenizer.from_file(merge_bpe.default_tokenizer()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(r["token_ids"], "<u4").tolist() for r in got] == [w.ids for w in want]
    assert [r["decoded"].decode() for r in got] == [t or "" for t in texts]
    assert {r["part"] for r in got} == {7}
    assert merge_bpe.encode(docs.limit(0), source).count() == 0


def test_tokens_that_merges_never_give_are_not_used():
    # "abc" is made of "a" and "bc", but "ab" is merged first.
    signs = [chr(c) for c in merge_bpe.byte_characters().values()]
    vocabulary = {s: i for i, s in enumerate([*signs, "ab", "bc", "abc"])}
    source = json.dumps({"model": {"type": "BPE", "vocab": vocabulary, "merges": ["a b", "b c", "a bc"]}, "added_tokens": [], "normalizer": None})
    made = merge_bpe.Encoder(source)
    assert np.frombuffer(made.encode("abcbc"), "<u4").tolist() == [vocabulary["ab"], vocabulary["c"], vocabulary["bc"]]

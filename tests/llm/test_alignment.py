"""Token links against a brute-force model that compares every two tokens, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetcrm.llm import alignment, merge_bpe

SCRAPS = ["the ", " a", "  ", "\n", "tion", "qu", "é", "中", "😀", "<|endoftext|>", "<s>", "<0x41>", "12", "\x00", "strange words ", "ing", "▁"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    some = ["".join(draw.choices(SCRAPS[:-1], k=draw.randint(1, 25))) for _ in range(150)]
    return [*some, None, "", " ", "▁", "a ▁b", "the same", "the same", "".join(draw.choices(SCRAPS[:-1], k=3000))]


def brute(texts):
    """Measures of each text by comparing all tokens of one tokenizer with all of the other."""
    first, second = Tokenizer.from_file(merge_bpe.default_tokenizer()), sentencepiece.SentencePieceProcessor(model_file=alignment.default_model())
    first.encode_special_tokens = True
    byte = {chr(c): b for b, c in merge_bpe.byte_characters().items()}

    def spans(tokens):
        at, out = 0, []
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out

    rows, holders = [], Counter()
    for text in texts:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            rows.append(None)
            continue
        a, b = spans(a), spans(b)
        links = [(x, y) for x, s, e in a for y, s2, e2 in b if s < e2 and s2 < e]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [(",".join(str(x) for x, s, e in a if lo <= s < hi) + "|" + ",".join(str(x) for x, s, e in b if lo <= s < hi))
                  for lo, hi in zip([0, *ends], ends)]
        holders.update(set(links))
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    highest = Counter()
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(holders[p] == highest[p[0]] for p in r[3]), sum(holders[p] for p in r[3]), r[4]) for r in rows]


@pytest.mark.parametrize("most_pairs", [alignment.CHUNK_PAIRS, 200])
def test_links_equal_brute_force(spark, texts, monkeypatch, most_pairs):
    monkeypatch.setattr(alignment, "CHUNK_PAIRS", most_pairs)
    monkeypatch.setattr(alignment, "pieces", lambda offsets, most: ((i, min(i + 7, len(offsets) - 1)) for i in range(0, len(offsets) - 1, 7)))
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, chunk string, pair int").repartition(3)
    with open(alignment.default_model(), "rb") as file:
        model = file.read()
    source = merge_bpe.read_tokenizer(merge_bpe.default_tokenizer())
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.token_links(docs, source, model).collect()}
    want = {None if i == 3 else i: row for i, row in enumerate(brute(texts))}
    assert got == want
    assert alignment.token_links(docs.limit(0), source, model).count() == 0

"""Byte-level BPE encoding in linear time by backtracking over longest matches, and decoding through an offset table.

Merging pairs step by step isn't needed: a row of tokens is what the merges produce exactly when every two neighbours
are, taken alone. An Aho-Corasick automaton finds the longest token that starts at each character. The encoder takes it
if it is compatible with the token before, else its next shorter prefix, and steps back where nothing fits. Answers
about pairs are kept in a table.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from fleetcrm.llm.byte_bpe import SPLIT_PATTERN
from fleetcrm.llm.text import with_columns

#: How many words, parts of texts and pairs of tokens a worker remembers.
REMEMBERED = 200_000

_NEVER = 1 << 62
_LONGER_SPACE = re.compile(r" \s|\s ").search


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: printable bytes stand for themselves, the
    others for the characters from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and added tokens of a tokenizer file (byte-level BPE, JSON)."""

    def __init__(self, source: str):
        made = json.loads(source)
        model, added = made["model"], made["added_tokens"]
        if model["type"] != "BPE" or made["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only byte-level BPE without normalisation, with added tokens that match literally")
        self.ids: dict[str, int] = model["vocab"]
        self.added: dict[str, int] = {t["content"]: t["id"] for t in added}
        back = {chr(c): b for b, c in byte_characters().items()}
        self.bytes_of: list[bytes] = [b""] * (1 + max([*self.ids.values(), *self.added.values()]))
        for token, i in self.ids.items():
            self.bytes_of[i] = bytes(back[c] for c in token)
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()
        #: When each merge is due, the token it makes, and each token's halves.
        self.due: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            both = self.ids[left], self.ids[right]
            token = self.ids[left + right]
            if token in self.halves:
                raise ValueError(f"two merges make {left + right!r}")
            self.due[both], self.halves[token], self.made_at[token] = rank, both, rank

    def edge(self, token: int, side: int) -> list[int]:
        """What stands at one edge (0 left, 1 right) of ``token`` while it is merged, from a single byte to itself."""
        found = [token]
        while token in self.halves:
            token = self.halves[token][side]
            found.append(token)
        return found[::-1]

    def first_joined(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the border when the bytes of two neighbouring tokens are merged, None if none is.

        Equal merges are made from left to right.
        """
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            gone_left = self.made_at[a[i + 1]] if i + 1 < len(a) else _NEVER
            gone_right = self.made_at[b[j + 1]] if j + 1 < len(b) else _NEVER
            due = self.due.get((a[i], b[j]), _NEVER)
            if due < gone_left and due <= gone_right:
                return a[i], b[j]
            if gone_left == gone_right == _NEVER:
                return None
            if gone_left <= gone_right:
                i += 1
            else:
                j += 1

    def reachable(self) -> dict[str, int]:
        """Tokens that merging their own bytes really gives."""
        whole: dict[int, bool] = {}
        for token in sorted(self.ids.values(), key=lambda t: self.made_at.get(t, -1)):
            halves = self.halves.get(token)
            whole[token] = len(self.bytes_of[token]) == 1 if halves is None else \
                whole[halves[0]] and whole[halves[1]] and self.first_joined(*halves) == halves
        return {text: token for text, token in self.ids.items() if whole[token]}


class Encoder:
    """Encodes texts to ids, written as little-endian unsigned 32-bit integers."""

    def __init__(self, source: str):
        self.vocabulary = Vocabulary(source)
        self.tokens = self.vocabulary.reachable()
        self.written = byte_characters()
        if missing := [b for b, c in self.written.items() if chr(c) not in self.tokens]:
            raise ValueError(f"no token for bytes {missing}")
        self.size = {token: len(text) for text, token in self.tokens.items()}
        self.matches = ahocorasick.Automaton()
        for text, token in self.tokens.items():
            self.matches.add_word(text, token)
        self.matches.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.parts = regex.compile(SPLIT_PATTERN).findall
        added = sorted(self.vocabulary.added, key=len, reverse=True)
        self.apart = re.compile("(" + "|".join(map(re.escape, added)) + ")").split if added else lambda text: [text]
        self.fits = lru_cache(REMEMBERED)(lambda left, right: self.vocabulary.first_joined(left, right) is None)
        self.part = lru_cache(REMEMBERED)(self._part)
        self.word = lru_cache(REMEMBERED)(lambda word: self.cut(" " + word))

    def _prefix(self, text: str, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``, which starts ``text``."""
        if token not in self.shorter:
            sizes = range(self.size[token] - 1, 0, -1)
            self.shorter[token] = next((self.tokens[text[:n]] for n in sizes if text[:n] in self.tokens), None)
        return self.shorter[token]

    def _part(self, part: str) -> list[int]:
        """The ids of one part of a text, as the split pattern cuts it."""
        text = part.encode().decode("latin-1").translate(self.written)
        whole = self.tokens.get(text)
        if whole is not None:
            return [whole]
        longest = self.matches.iter_long
        ids: list[int] = []
        at, token, dead = 0, next(longest(text))[1], set()
        while True:
            end = at + self.size[token]
            if end not in dead and (not ids or self.fits(ids[-1], token)):
                ids.append(token)
                if end == len(text):
                    return ids
                at, token = end, next(longest(text, end))[1]
                continue
            shorter = self._prefix(text[at:end], token)
            if shorter is None:
                dead.add(at)
                token = ids.pop()
                at -= self.size[token]
            else:
                token = shorter

    def cut(self, text: str) -> bytes:
        """The ids of a text without added tokens, part by part."""
        ids: list[int] = []
        for part in self.parts(text):
            ids += self.part(part)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain(self, text: str) -> bytes:
        """The ids of a text without added tokens.

        No part reaches across a space that stands between two other characters, so words are encoded with the one
        space before them and remembered; texts with longer white space are cut as a whole.
        """
        if not text or text[0] == " " or text[-1] == " " or _LONGER_SPACE(text):
            return self.cut(text)
        first, *words = text.split(" ")
        return self.cut(first) + b"".join(map(self.word, words))

    def encode(self, text: str | None) -> bytes:
        """Added tokens get their own ids wherever their text stands."""
        pieces = self.apart(text or "")
        if len(pieces) == 1:
            return self._plain(pieces[0])
        added = self.vocabulary.added
        return b"".join(np.uint32(added[p]).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(pieces))


@lru_cache(1)
def encoder(source: str) -> Encoder:
    """One encoder stays in each worker process, with the words it has met."""
    return Encoder(source)


class Decoder:
    """Maps ids to bytes: all tokens lie end to end, ``starts`` says where each begins."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.starts[ids + 1] - self.starts[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - (ends - sizes), sizes)
        return self.data[at].tobytes()


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Adds ``to``: the ids of each whole text as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a tokenizer file. NULL and empty texts get no ids. All other columns stay; one named
    ``to`` is replaced. Repeated rows each get their ids; an empty table stays empty.
    """

    def start():
        made = encoder(tokenizer)
        return lambda batch: [pa.array([made.encode(t.as_py()) for t in batch.column(text)], pa.binary())]

    return with_columns(docs, [StructField(to, BinaryType())], start)


def decode(docs: DataFrame, tokenizer: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Adds ``to``: the bytes that the ids stand for. NULL ids give no bytes; an id outside the vocabulary is an error."""
    tokens = Vocabulary(tokenizer).bytes_of

    def start():
        made = Decoder(tokens)
        return lambda batch: [pa.array([made.decode(np.frombuffer(x.as_py() or b"", "<u4").astype(np.int64))
                                        for x in batch.column(ids)], pa.binary())]

    return with_columns(docs, [StructField(to, BinaryType())], start)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def merged_token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encodes all documents and decodes them again: token counts and digests of the ids and of the decoded texts."""
    tokenizer = read_tokenizer(path or default_tokenizer())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = decode(encode(docs, tokenizer).drop("text"), tokenizer)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

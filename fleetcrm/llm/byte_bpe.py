"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

Every byte stands as one printable character, every vocabulary entry as a piece
of such characters with its negative rank as score, so that sentencepiece joins
pairs in rank order. Texts are cut by the split pattern first and each part is
encoded by itself; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from fleetcrm.llm.text import with_columns

#: How texts are cut before encoding: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the character with code FIRST_CHARACTER + b.
FIRST_CHARACTER = 0x100
_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}

_LONGER_SPACE = re.compile(r" \s|\s ").search

#: How many encoded words a worker remembers before it starts anew.
REMEMBERED = 150_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank), in order of rank."""
    with open(path, "rb") as lines:
        entries = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in entries] != list(range(len(entries))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in entries]


def _written(part: bytes) -> str:
    return part.decode("latin-1").translate(_CHARACTERS)


def model_bytes(vocabulary: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model; piece ids are ranks, the unknown piece comes last."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=_written(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts to ids, written as little-endian unsigned 32-bit integers.

    With the default pattern a part never reaches across a space that stands
    between two other characters. Words are therefore encoded with the one space
    before them and remembered; texts with longer white space are cut as a whole.
    """

    def __init__(self, model: bytes, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {token: np.uint32(rank).tobytes() for rank, token in enumerate(vocabulary)}
        self.cut = regex.compile(pattern).findall
        self.by_word = pattern == SPLIT_PATTERN
        self.known: dict[str, bytes] = {}

    def _parts(self, parts: list[str]) -> list[bytes]:
        """The ids of parts that the pattern has cut."""
        found = []
        for part in parts:
            raw = part.encode()
            found.append(self.whole.get(raw) or np.array(self.processor.encode_as_ids(_written(raw)), "<u4").tobytes())
        return found

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or text[0] == " " or text[-1] == " " or _LONGER_SPACE(text):
            return b"".join(self._parts(self.cut(text)))
        first, *words = text.split(" ")
        new = [word for word in set(words) if word not in self.known]
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = list(set(words))
            cut = [self.cut(" " + word) for word in new]
            ids = iter(self._parts([part for parts in cut for part in parts]))
            self.known.update((word, b"".join(next(ids) for _ in parts)) for word, parts in zip(new, cut))
        return b"".join(self._parts(self.cut(first)) + [self.known[word] for word in words])


def encode(docs: DataFrame, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN, text: str = "text",
           to: str = "token_ids") -> DataFrame:
    """Adds ``to``: the ids of each whole text as little-endian unsigned 32-bit integers.

    NULL and empty texts get no ids. All other columns stay; one named ``to``
    is replaced. Repeated rows each get their ids; an empty table stays empty.
    """
    model = model_bytes(vocabulary)

    def start():
        encoder = Encoder(model, vocabulary, pattern)
        return lambda batch: [pa.array([encoder.encode(t.as_py()) for t in batch.column(text)], pa.binary())]

    return with_columns(docs, [StructField(to, BinaryType())], start)


def decode(docs: DataFrame, vocabulary: list[bytes], ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Adds ``to``: the bytes that the ids stand for. NULL ids give no bytes; an id outside the vocabulary is an error."""

    def start():
        def each(batch: pa.RecordBatch) -> list[pa.Array]:
            numbers = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in batch.column(ids))
            return [pa.array([b"".join(map(vocabulary.__getitem__, x)) for x in numbers], pa.binary())]

        return each

    return with_columns(docs, [StructField(to, BinaryType())], start)


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encodes all documents and decodes them again: token counts and digests of the ids and of the decoded bytes."""
    vocabulary = read_ranks(ranks or default_ranks())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = decode(encode(docs, vocabulary).drop("text"), vocabulary)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

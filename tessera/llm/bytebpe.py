"""Byte-level BPE encoding and decoding with a sentencepiece model.

A byte-level vocabulary is a list of byte strings in the order of their
merges. Written as a sentencepiece BPE model, each byte is a printable
character and each byte string a piece scored by its negative rank, so
sentencepiece merges the same pairs in the same order.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.wordids import byte_characters

# The split pattern published with these vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DIGESTS = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
)


def parse_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank per line), by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | bytes) -> bytes:
    """A protobuf field: a varint, or bytes with their length."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which token i is piece i.

    The text isn't normalised, and spaces are ordinary characters. One more
    piece, the last, is the unknown piece that sentencepiece demands; no text
    of mapped bytes reaches it.
    """
    characters = byte_characters()
    pieces = [
        _field(1, _field(1, "".join([characters[b] for b in token]).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _field(3, 2))
    # Trainer: model type BPE, vocabulary size, ids of unknown, begin, end and padding (-1: none).
    none = (1 << 64) - 1
    trainer = b"".join(_field(k, v) for k, v in ((3, 2), (4, len(tokens) + 1), (40, len(tokens)), (41, none), (42, none), (43, none)))
    # Normaliser: identity, no leading space, no white space removed or escaped.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class ByteLevelBPE:
    """Encoder and decoder. Words repeat, so their ids are kept, as
    little-endian 32-bit integers."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT, limit: int = 700_000):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.split = regex.compile(split)
        self.characters = byte_characters()
        self.words: dict[str, bytes] = {}
        self.limit = limit

    def _words(self, text: str) -> list[str]:
        """``text`` in stretches that begin where a part of the split pattern does.

        A space before a character that isn't white space always begins a
        part, so most texts are cut at their spaces, and others by the pattern.
        """
        if "\0" in text or regex.search(r" (?:\s|$)", text):
            return self.split.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, words: set[str]) -> None:
        """Encode the words that aren't known yet, all in one call."""
        parts = {word: self.split.findall(word) for word in words if word not in self.words}
        new = {part for own in parts.values() for part in own if part not in self.words}
        merged = []
        for part in new:
            rank = self.ranks.get(part.encode("utf-8", "replace"))
            if rank is None:
                merged.append(part)
            else:  # a part that is a token stays whole, even if no merges lead to it
                self.words[part] = struct.pack("<I", rank)
        # Every byte becomes its character at once; byte FF, which UTF-8 never has, keeps the parts apart.
        joined = b"\xff".join([part.encode("utf-8", "replace") for part in merged])
        symbols = joined.decode("latin-1").translate(self.characters).split(self.characters[255]) if merged else []
        for part, ids in zip(merged, self.model.encode(symbols, num_threads=1)):
            self.words[part] = struct.pack(f"<{len(ids)}I", *ids)
        for word, own in parts.items():
            if len(own) != 1:
                self.words[word] = b"".join([self.words[part] for part in own])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        if len(self.words) > self.limit:
            self.words.clear()
        words = [self._words(text) for text in texts]
        self._learn(set().union(*words))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, own)), "<u4") for own in words]

    def encode_all(self, texts: pa.Array, characters: int = 4_000_000) -> Iterator[np.ndarray]:
        """The ids of each text of a column (null: none), encoded in groups of
        about so many characters."""
        group, held = [], 0
        for text in texts:
            group.append(text.as_py() or "")
            held += len(group[-1])
            if held >= characters:
                yield from self.encode(group)
                group, held = [], 0
        yield from self.encode(group)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every whole text, decode the ids again, and return ``doc_id``,
    ``n_tokens`` and the SHA-256 of both: of the decimal ids joined by commas,
    and of the decoded bytes.

    ``ranks`` is a rank file, by default ``byte_bpe_multi_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names. Null and empty texts have no tokens
    and the digest of the empty string. Each row is encoded on its own, so
    repeated rows give equal results. Only ``doc_id`` and ``text`` are read.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        shared = documents.sparkSession.sparkContext.broadcast({"ranks": f.read()})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # stays in the worker between tasks
        if "encoder" not in state:
            state["encoder"] = ByteLevelBPE(parse_ranks(state["ranks"]))
            state["decimal"] = [b"%d" % i for i in range(len(state["encoder"].tokens))]
        encoder, decimal = state["encoder"], state["decimal"]
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                written = b",".join(map(decimal.__getitem__, ids.tolist()))
                rows.append((doc, len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
            columns = zip(*rows) if rows else [[]] * len(DIGESTS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, DIGESTS)], schema=DIGESTS)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )

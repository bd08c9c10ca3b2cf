"""Byte-level BPE encoding and decoding with forced boundaries.

A pair of bytes that occurs inside no token of the vocabulary is always parted:
whatever merges apply, a token ends between the two.  Texts are cut at such
pairs, the fragments are encoded independently and their ids concatenated.
Most fragments are words or shorter and repeat all the time, so each worker
encodes a fragment once and looks it up afterwards.

The tokenizer also splits a text by a pattern before it merges bytes.  A cut is
used only where that pattern finds the same pieces on both sides without seeing
the other one: not after white space, whose last character may join the next
word, and not before an apostrophe, which may start a contraction.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow_rows import slices, texts
from .subwords import byte_letters

KNOWN_FRAGMENTS = 1_000_000
# Longer fragments are encoded each time they occur, so that memory stays bounded.
KNOWN_LENGTH = 200


class ByteBpe:
    """Encodes and decodes with a byte-level BPE file of the tokenizers library.

    Strings of special tokens inside a text become those tokens, as the library
    does by default, or ordinary text if ``plain``."""

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain
        description = json.loads(self._tokenizer.to_str())
        before = description["pre_tokenizer"] or {}
        if description["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError(f"{path} is no byte-level vocabulary that takes texts as they are")
        value = {letter: byte for byte, letter in byte_letters().items()}
        added = {t["content"] for t in description["added_tokens"]}
        self.token_bytes = [b""] * (max(self._tokenizer.get_vocab().values()) + 1)
        inside = np.zeros(1 << 16, bool)
        for token, number in self._tokenizer.get_vocab().items():
            data = token.encode() if token in added else bytes(value[c] for c in token)
            self.token_bytes[number] = data
            pairs = np.frombuffer(data, np.uint8).astype(np.uint16)
            if token not in added:
                inside[pairs[:-1] << 8 | pairs[1:]] = True
        self._forced = ~inside
        # No cut inside a character or before an apostrophe.
        self._forced.reshape(256, 256)[:, [*range(0x80, 0xC0), ord("'")]] = False
        # No cut after white space; letters of two bytes are told apart by their first byte.
        self._forced.reshape(256, 256)[[*range(0x21), 0x7F]] = False
        self._special = None if plain or not added else re.compile(b"|".join(re.escape(t.encode()) for t in sorted(added, key=len, reverse=True)))
        self._known: dict[bytes, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece, straight from the library."""
        return [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _cuts(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Where the fragments of ``data`` start; each of ``starts`` is one."""
        codes = np.frombuffer(data, np.uint8).astype(np.uint16)
        cut = np.zeros(len(codes) + 1, bool)
        if len(codes) > 1:
            cut[1:-1] = self._forced[codes[:-1] << 8 | codes[1:]]
            wide = np.flatnonzero(cut[1:-1] & (codes[:-1] >= 0x80)) + 1
            lead = codes[np.maximum(wide - 2, 0)]
            cut[wide[(lead < 0xC3) | (lead > 0xDF)]] = False
        for found in self._special.finditer(data) if self._special else ():
            cut[found.start():found.end()] = False
            cut[[found.start(), found.end()]] = True
        cut[starts] = True
        cut[-1] = False
        return np.flatnonzero(cut)

    def _learn(self, fragments: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each fragment; long ones are not remembered."""
        new = fragments.difference(self._known)
        if len(self._known) + len(new) > KNOWN_FRAGMENTS:
            self._known.clear()
            new = fragments
        pieces, passing = list(new), {}
        for at in range(0, len(pieces), 4096):
            some = pieces[at:at + 4096]
            for piece, ids in zip(some, self.encode_pieces([p.decode() for p in some])):
                (self._known if len(piece) <= KNOWN_LENGTH else passing)[piece] = np.asarray(ids, "<u4").tobytes()
        return {**self._known, **passing} if passing else self._known

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [t.encode() for t in batch]
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        data, starts = b"".join(parts), ends - [len(p) for p in parts]
        if not data:
            return [b""] * len(batch)
        cuts = self._cuts(data, starts[starts < len(data)])
        edges = [*cuts.tolist(), len(data)]
        fragments = [data[a:b] for a, b in zip(edges, edges[1:])]
        known = self._learn(set(fragments))
        first, last = np.searchsorted(cuts, starts), np.searchsorted(cuts, ends)
        return [b"".join(map(known.__getitem__, fragments[a:b])) for a, b in zip(first.tolist(), last.tolist())]

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def byte_bpe(path: str, plain: bool = False) -> ByteBpe:
    """The codec of ``path``, shared by the tasks of one Python worker."""
    return ByteBpe(path, plain)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) for each
    row of ``docs`` (columns doc_id, text).

    ``tokenizer`` is a file that every executor can read.  Null text counts as
    empty and has no ids; repeated rows give a row each; an empty table gives an
    empty result.  Whole texts are encoded where they were read."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(byte_bpe(tokenizer).encode(texts(batch, "text")), pa.binary())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``encoded`` (columns doc_id, ids).
    Bytes that are no UTF-8 become replacement characters; null ids an empty text."""
    schema = T.StructType([encoded.schema["doc_id"], T.StructField("text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            found = [byte_bpe(tokenizer).decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], names=schema.names)

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for each
    row of ``docs`` (columns doc_id, text): the ids of the text, and the text
    that these ids decode to, as digests that can be compared with another
    installation.  Nulls, repeated rows and empty tables as in ``encode_texts``."""
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, sha = byte_bpe(tokenizer), lambda data: hashlib.sha256(data).hexdigest()
        for batch in slices(batches, "text"):
            ids = codec.encode(texts(batch, "text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([sha(x) for x in ids], pa.string()),
                pa.array([sha(codec.decode(x).encode()) for x in ids], pa.string())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(digest, schema)

"""Subword encoding of whole texts, one distinct pre-token at a time.

The tokenizers of this library never join characters across a blank that is
followed by a character other than white space.  A text therefore falls into
independent pre-tokens at those blanks, and the ids of a text are the ids of
its pre-tokens in a row.  Real text repeats its pre-tokens, so each worker
encodes a pre-token once, remembers the result, and looks it up afterwards.
The memory is emptied when it holds ``CACHE_ENTRIES`` pre-tokens, which costs
time but changes no result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

CACHE_ENTRIES = 1_000_000
# Longer pre-tokens are encoded each time they occur, so that memory stays bounded.
CACHED_LENGTH = 200
# A word of Latin letters and what follows it, perhaps with a second one on the next line.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@[-^`{-~]*)(?:\n([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@[-^`{-~]*))?")
PROBES = ("of", "Straße", "WORLD,", "été.", "interoperability", "ÑANDÚ", "price$$$", "end.)\nÉtat", "one\nWorld?!")
OPEN_BLANK = re.compile(r" (?=\s|$)")


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of ``text``, without the blank that each but the first
    begins with.  ``" ".join`` gives the text back."""
    parts = text.split(" ")
    if not OPEN_BLANK.search(text):
        return parts
    whole, run = [], parts[0]
    for part in parts[1:]:
        if part and not part[0].isspace():
            whole.append(run)
            run = part
        else:
            run = f"{run} {part}"
    whole.append(run)
    return whole


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)}


class SubwordEncoder:
    """Encodes texts with a ``tokenizers`` file, without added special tokens.

    Special strings inside a text are handled as the library does by default.
    ``ids`` returns the ids as little-endian unsigned 32-bit integers,
    ``count`` their number without building them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._bytes = [i.to_bytes(4, "little") for i in range(max(self._tokenizer.get_vocab().values()) + 1)]
        self._ids: dict[str, bytes] = {}
        self._signs = lru_cache(maxsize=4096)(lambda signs: self._library([signs])[0])
        # How the tokenizer hands plain words to its model, after a blank and after a line end: with the blank, or in lower case.
        wanted = self._library([f" {p}" for p in PROBES])
        ways = ((lambda w: f" {w}", str), (str.lower, str.lower))
        self._as_pieces = next((way for way in ways if [self._plain(p, *way) for p in PROBES] == wanted), None)
        self._counts: dict[str, int] = {}

    def _library(self, pieces: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.asarray(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _word(self, word: str) -> bytes:
        """The ids of a word straight from the tokenizer's model."""
        tokens = self._model.tokenize(word.encode().decode("latin-1").translate(self._letters))
        return b"".join([self._bytes[t.id] for t in tokens])

    def _plain(self, piece: str, after_blank: Callable[[str], str], after_line: Callable[[str], str]) -> bytes | None:
        """The ids of a piece of plain words, put together from those of its
        words and signs; None for any other piece."""
        match = PLAIN.fullmatch(piece)
        if not match:
            return None
        word, signs, second, last = match.groups()
        ids = self._ids.get(word) or self._word(after_blank(word))
        if second:
            ids += self._signs(f"{signs}\n") + self._word(after_line(second))
            signs = last
        return ids + self._signs(signs) if signs else ids

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of pre-tokens that follow a blank."""
        found = [self._plain(p, *self._as_pieces) for p in pieces] if self._as_pieces else [None] * len(pieces)
        rest = iter(self._library([f" {p}" for p, ids in zip(pieces, found) if ids is None]))
        return [next(rest) if ids is None else ids for ids in found]

    def _learn(self, texts: list[list[str]], known: dict, value) -> dict:
        """``known`` with every pre-token of ``texts``; long ones in a copy only."""
        new = set().union(*texts).difference(known)
        if len(known) + len(new) > CACHE_ENTRIES:
            known.clear()
            new = set().union(*texts)
        pieces = list(new)
        passing = {}
        for at in range(0, len(pieces), 4096):
            some = pieces[at:at + 4096]
            for piece, ids in zip(some, self._encode(some)):
                (known if len(piece) <= CACHED_LENGTH else passing)[piece] = value(ids)
        return {**known, **passing} if passing else known

    def ids(self, texts: list[str]) -> list[bytes]:
        split = [pre_tokens(t) for t in texts]
        first = self._library([s[0] for s in split])
        rest = [s[1:] for s in split]
        known = self._learn(rest, self._ids, bytes)
        return [head + b"".join(map(known.__getitem__, r)) for head, r in zip(first, rest)]

    def count(self, texts: list[str]) -> list[int]:
        split = [pre_tokens(t) for t in texts]
        first = self._library([s[0] for s in split])
        rest = [s[1:] for s in split]
        known = self._learn(rest, self._counts, lambda ids: len(ids) // 4)
        return [len(head) // 4 + sum(map(known.__getitem__, r)) for head, r in zip(first, rest)]


@lru_cache(maxsize=4)
def encoder(path: str) -> SubwordEncoder:
    """The encoder of ``path``, shared by the tasks of one Python worker."""
    return SubwordEncoder(path)

"""How two tokenizers cut the same texts, and which of their tokens belong together.

Byte positions where a token of both sides ends divide a text into groups; all
tokens of one side in a group are linked with all of the other side.  How many
documents hold a pair of tokens linked says how well they correspond.

The pairs are counted outside of memory, as a merge sort does:

1. Each task collects records (pair, document, links) and, when it holds enough
   of them, sorts them and deals them out by first token into a few dozen
   pieces, each compressed with zstandard.  Such a set of pieces is a *run*.
2. Only the pairs of the runs and their counts are merged.  A heap takes the
   least pair of all runs in turn, so each pair's counts meet and are added up.
   Pairs arrive by first token, so its highest count is known when the next one
   begins.  A task merges ``FAN_IN`` runs; more of them take another pass.
3. The counts stream past the runs, and each run adds up what its own documents
   get from them.

A pair that every document holds is one entry in each run, so no token is hot,
and the records of documents are never gathered by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Stage
from .arrow_rows import slices, texts
from .byte_bpe import ByteBpe

PIECES = 32
RUN_RECORDS = 1_500_000
FAN_IN = 64
KNOWN_WORDS = 300_000
LONG_GROUP = 64
AFTER_SPACE = re.compile(r"(?:\A|\s) ")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
STATISTICS = ["n_a", "n_b", "n_groups", "n_links"]


def words(text: str) -> list[str]:
    """``text``, with a blank put before it, cut before each blank that follows
    a character other than white space.  The blank that each word begins with is
    left out."""
    parts = text.split(" ")
    if not AFTER_SPACE.search(text):
        return parts
    whole, run = [], parts[0]
    for part in parts[1:]:
        if run and not run[-1].isspace():
            whole.append(run)
            run = part
        else:
            run = f"{run} {part}"
    return [*whole, run]


def _concatenated(arrays: list, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays]).astype(kind, copy=False)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Aligner:
    """Links the tokens of a byte-level BPE file of the tokenizers library (a)
    and a sentencepiece model (b), one distinct word at a time.

    No token of either vocabulary goes on past a blank that follows another
    character, so both sides cut there and each word is aligned once."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece

        self.a, self.b = ByteBpe(path_a, plain=True), sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces) or any(re.search(rb"\S ", t) and re.search(r"\S ", t.decode("utf-8", "replace")) for t in self.a.token_bytes):
            raise ValueError("a token goes on past the end of a word")
        byte = [BYTE_PIECE.fullmatch(p) if self.b.is_byte(k) else None for k, p in enumerate(pieces)]
        self.bytes_b = [bytes([int(m[1], 16)]) if m else p.replace("▁", " ").encode() for m, p in zip(byte, pieces)]
        self.sizes = [np.array([len(t) for t in side]) for side in (self.a.token_bytes, self.bytes_b)]
        self.names = [[b"%d%s" % (k, end) for end in ends for k in range(len(side))] for side, ends in ((self.a.token_bytes, (b",", b"|")), (self.bytes_b, (b",", b";")))]
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.facts = np.zeros((0, 5), np.int64)  # STATISTICS and whether both sides give the word's bytes
        self.first = np.zeros(1, np.int64)  # where each word's pairs start
        self.pairs, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        whole = [f" {w}" for w in new]
        # The library gives an empty text no tokens, not even its blank.
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(new, num_threads=1)]
        sound = [b"".join(map(self.bytes_b.__getitem__, ids)) == w.encode() for ids, w in zip(b, whole)]
        sides = [[ids if ok else [] for ids, ok in zip(side, sound)] for side in (self.a.encode_pieces(whole), b)]
        counts = [np.fromiter(map(len, side), np.int64, len(new)) for side in sides]
        owner = [np.repeat(np.arange(len(new)), n) for n in counts]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, counts)]
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        inside = [np.bincount(g, minlength=len(shared)) for g in group]
        of_word = owner[0][np.cumsum(inside[0]) - 1]
        per_word = lambda values, of: np.bincount(of, weights=values, minlength=len(new)).astype(np.int64)
        facts = np.stack([*counts, np.bincount(of_word, minlength=len(new)), per_word(inside[0] * inside[1], of_word), sound], 1)

        last = [np.concatenate([g[1:] != g[:-1], [True] * (len(g) > 0)]) for g in group]
        code = [x + len(size) * ended for x, size, ended in zip(ids, self.sizes, last)]
        place = [np.arange(len(g)) + before[g] for g, before in zip(group, (np.cumsum(inside[1]) - inside[1], np.cumsum(inside[0])))]
        named = np.empty(len(ids[0]) + len(ids[1]), object)
        for side in (0, 1):
            named[place[side]] = [self.names[side][k] for k in code[side].tolist()]
        named, edges = named.tolist(), np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()

        pairs, links, of = self._pairs(ids, inside, of_word)
        at = len(self.known)
        self.known.update(zip(new, range(at, at + len(new))))
        self.groups += [b"".join(named[x:y])[:-1] for x, y in zip(edges, edges[1:])]
        self.facts = np.concatenate([self.facts, facts])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.bincount(of, minlength=len(new)))])
        self.pairs, self.links = np.concatenate([self.pairs, pairs]), np.concatenate([self.links, links])

    def _pairs(self, ids: list[np.ndarray], inside: list[np.ndarray], of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The linked pairs of all groups, their number of links and their word.
        A long group is reduced to its different tokens first."""
        size, starts = len(self.sizes[1]), [np.cumsum(n) - n for n in inside]
        short = inside[0] * inside[1] <= LONG_GROUP ** 2
        n = [np.where(short, x, 0) for x in inside]
        each = np.repeat(np.arange(len(short)), n[0])
        left = np.repeat(ids[0][_ranges(starts[0], n[0])], n[1][each])
        right = ids[1][_ranges(starts[1][each], n[1][each])]
        found = [(left * size + right, np.ones(len(left), np.int64), np.repeat(of_word[each], n[1][each]))]
        for g in np.flatnonzero(~short):
            (x, nx), (y, ny) = (np.unique(ids[k][starts[k][g]:starts[k][g] + inside[k][g]], return_counts=True) for k in (0, 1))
            found.append(((x[:, None] * size + y).ravel(), np.outer(nx, ny).ravel(), np.full(len(x) * len(y), of_word[g])))
        pairs, links, of = (_concatenated(x, np.int64) for x in zip(*found))
        order = np.argsort(of, kind="stable")
        return pairs[order], links[order], of[order]

    def align(self, batch: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its STATISTICS and the digest of its groups; then the
        pairs of all texts with the text and the number of links of each."""
        split = [words(t) if t else [] for t in batch]
        new = set().union(*split).difference(self.known)
        if self.known and len(self.known) + len(new) > KNOWN_WORDS:
            self.clear()
            new = set().union(*split)
        new = list(new)
        for at in range(0, len(new), 1 << 15):
            self._learn(new[at:at + (1 << 15)])
        lengths = np.array([len(s) for s in split])
        numbers = list(map(self.known.__getitem__, chain.from_iterable(split)))
        word, ends = np.array(numbers, np.int64), np.cumsum(lengths).tolist()
        text = np.repeat(np.arange(len(batch)), lengths)
        bad = np.zeros(len(batch), bool)
        bad[text[self.facts[word, 4] == 0]] = True
        statistics = np.stack([np.bincount(text, weights=self.facts[word, k], minlength=len(batch)) for k in range(4)], 1).astype(np.int64)
        statistics[bad] = 0
        digests = ["" if b or not n else hashlib.sha256(b";".join(map(self.groups.__getitem__, numbers[end - n:end]))).hexdigest()
                   for n, end, b in zip(lengths.tolist(), ends, bad)]
        once, times = np.unique((text * len(self.known) + word)[~bad[text]], return_counts=True)
        text, word = once // max(1, len(self.known)), once % max(1, len(self.known))
        n = self.first[word + 1] - self.first[word]
        at = _ranges(self.first[word], n)
        return statistics, digests, self.pairs[at], np.repeat(text, n), self.links[at] * np.repeat(times, n)


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two files, shared by the tasks of one Python worker."""
    return Aligner(path_a, path_b)


def _squeezed(values: np.ndarray, kind=np.int64) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values, kind).tobytes(), 1)


def _expanded(data: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def run_pieces(pairs: np.ndarray, texts_of: np.ndarray, links: np.ndarray, n_texts: int, size_b: int) -> Iterator[dict]:
    """The pieces of a run: records of the same pair and text are added up,
    sorted and dealt out by the pair's first token."""
    key = pairs * n_texts + texts_of
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    total, key = np.add.reduceat(links[order], starts) if len(starts) else links, key[starts]
    pairs, texts_of = key // n_texts, key % n_texts
    piece = (pairs // size_b % PIECES).astype(np.uint8)
    order, counts = np.argsort(piece, kind="stable"), np.bincount(piece, minlength=PIECES)
    for k, end in enumerate(np.cumsum(counts)):
        own = order[end - counts[k]:end]
        if len(own):
            different, held = np.unique(pairs[own], return_counts=True)
            yield {"piece": k, "pairs": _squeezed(different), "counts": _squeezed(held), "texts": _squeezed(texts_of[own], np.uint32), "links": _squeezed(total[own], np.uint32)}


def _write_runs(docs: DataFrame, path_a: str, path_b: str, stage: Stage) -> DataFrame:
    """A row for each piece of each run, and one with the run's documents."""
    key = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("run", T.LongType()), T.StructField("piece", T.IntegerType()),
        *[T.StructField(c, T.BinaryType()) for c in ("pairs", "counts", "texts", "links")],
        T.StructField("doc_ids", T.ArrayType(key)), T.StructField("digests", T.ArrayType(T.StringType())), T.StructField("statistics", T.BinaryType())])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, number = aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        doc_ids, digests, parts, records = [], [], [], 0

        def flush() -> pa.RecordBatch:
            statistics, *found = (np.concatenate(x) for x in zip(*parts))
            rows = [{"piece": None, "doc_ids": doc_ids, "digests": digests, "statistics": _squeezed(statistics)}]
            rows += run_pieces(*found, len(doc_ids), len(sides.sizes[1]))
            return pa.RecordBatch.from_pylist([{"run": number, **r} for r in rows], schema=arrow)

        for batch in slices(batches, "text"):
            statistics, new, pairs, text, links = sides.align(texts(batch, "text"))
            parts.append((statistics, pairs, text + len(doc_ids), links))
            doc_ids += batch.column("doc_id").to_pylist()
            digests += new
            records += len(pairs)
            if records >= RUN_RECORDS:
                yield flush()
                doc_ids, digests, parts, records, number = [], [], [], 0, number + 1
        if doc_ids:
            yield flush()

    return stage.put(docs.select("doc_id", "text").mapInArrow(write, schema), "runs")


def merged(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the counts of each pair over all ``runs`` (pairs, ascending, and counts)."""
    streams = [zip(pairs.tolist(), counts.tolist()) for pairs, counts in runs]
    found = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*streams), key=itemgetter(0))]
    pairs, counts = np.array(found, np.int64).reshape(-1, 2).T
    return pairs, counts


def _merge_counts(runs: DataFrame, n_runs: int) -> DataFrame:
    """``piece``, ``pairs`` and ``counts`` over all runs, a row for each piece."""
    def merge(own: pa.Table) -> pa.Table:
        columns = [map(_expanded, own.column(c).to_pylist()) for c in ("pairs", "counts")]
        pairs, counts = merged(zip(*columns))
        return pa.table({"run": own.column("part")[:1], "piece": own.column("piece")[:1], "pairs": [_squeezed(pairs)], "counts": [_squeezed(counts)]})

    counts = runs.where("piece IS NOT NULL").select("run", "piece", "pairs", "counts")
    while True:
        n_runs = -(-n_runs // FAN_IN)
        part = F.pmod(F.xxhash64("run"), F.lit(n_runs)).alias("part")
        counts = counts.select(part, "piece", "pairs", "counts").groupBy("part", "piece").applyInArrow(merge, "run long, piece int, pairs binary, counts binary")
        if n_runs == 1:
            return counts.drop("run")


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each row of ``docs``
    (columns doc_id, text).

    ``path_a`` is a byte-level BPE file of the tokenizers library, ``path_b`` a
    sentencepiece model, both readable on every executor.  Each reads the text
    with a blank before it; strings of special tokens are ordinary text.

    Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is held by as many documents as any pair of its
    first token), ``count_sum`` (documents that hold the pair, summed over the
    links) and ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those whose tokens do not give the text back, have
    no tokens: zeros and an empty digest.  Each row counts as a document; an
    empty table gives an empty result."""
    stage = Stage(docs.sparkSession)
    runs = _write_runs(docs, path_a, path_b, stage)
    n_runs, size_b = runs.where("piece IS NULL").count(), _vocabulary_size(path_b)
    counts = stage.put(_merge_counts(runs, max(1, n_runs)), "counts")
    chunks = n_runs // FAN_IN + 1

    def contribute(key: tuple, own: pa.Table, totals: pa.Table) -> pa.Table:
        pairs, total = (_concatenated([_expanded(x) for x in totals.column(c).to_pylist()], np.int64) for c in ("pairs", "counts"))
        first = pairs // size_b
        starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]])[:len(first)])
        highest = np.repeat(np.maximum.reduceat(total, starts), np.diff([*starts, len(first)])) if len(starts) else total
        rows = []
        for r in own.to_pylist():
            at = np.repeat(np.searchsorted(pairs, _expanded(r["pairs"])), _expanded(r["counts"]))
            text, links = _expanded(r["texts"], np.uint32), _expanded(r["links"], np.uint32).astype(np.int64)
            gains = np.zeros((text.max() + 1, 2), np.int64)
            np.add.at(gains[:, 0], text, links * (total[at] == highest[at]))
            np.add.at(gains[:, 1], text, links * total[at])
            rows.append({"run": r["run"], "gains": _squeezed(gains)})
        return pa.Table.from_pylist(rows, schema=pa.schema([("run", pa.int64()), ("gains", pa.binary())]))

    chunk = F.pmod(F.xxhash64("run"), F.lit(chunks)).cast("int").alias("chunk")
    dealt = runs.where("piece IS NOT NULL").select("piece", chunk, "run", "pairs", "counts", "texts", "links")
    everywhere = counts.select("piece", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "pairs", "counts")
    gains = dealt.groupBy("piece", "chunk").cogroup(everywhere.groupBy("piece", "chunk")).applyInArrow(contribute, "run long, gains binary")

    schema = T.StructType([
        docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in (*STATISTICS, "n_best", "count_sum")], T.StructField("groups_sha256", T.StringType())])

    def finish(own: pa.Table) -> pa.Table:
        at = own.column("statistics").is_valid().to_pylist().index(True)
        doc_ids = own.column("doc_ids").combine_chunks()[at].values
        total = np.zeros((len(doc_ids), 2), np.int64)
        for data in own.column("gains").drop_null().to_pylist():
            part = _expanded(data).reshape(-1, 2)
            total[:len(part)] += part
        statistics = _expanded(own.column("statistics")[at].as_py()).reshape(-1, 4)
        return pa.table([doc_ids, *statistics.T, *total.T, own.column("digests").combine_chunks()[at].values], names=schema.names)

    documents = runs.where("piece IS NULL").select("run", "doc_ids", "digests", "statistics")
    return documents.unionByName(gains, allowMissingColumns=True).groupBy("run").applyInArrow(finish, schema)


def _vocabulary_size(path: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()

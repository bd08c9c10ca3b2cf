"""Encoding, token alignment and conversation trees against plain versions.
All texts and conversations are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from xmlshred.llm import token_alignment
from xmlshred.llm.byte_bpe import byte_bpe, decode_ids, encode_texts, round_trip_digests
from xmlshred.llm.conversation_tree import conversation_tree, numbered_turns
from xmlshred.llm.token_alignment import align_tokenizers, aligner
from xmlshred.session import Stage

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
some = random.Random(11)
ALPHABET = [*"aqzjxst'rellvdm !?\"<|>endoftext  \n\n\t.,019-éüß 　́中文😀\x1c\x85\x7f", "<|endoftext|>", "'s", "'re", " '", " the ", "    ", " ====", "<s>", "<0x0A>"]
ODD = ["".join(some.choice(ALPHABET) for _ in range(some.randrange(40))) for _ in range(3000)]
LONG = " ".join(some.choice(["harbour", "tide", "boats.", "Élan,", "x9"]) for _ in range(400_000))
TEXTS = [None, "", " ", "  two  blanks  ", "▁ stands for a blank", "=" * 700, "the boat", "the boat", "The boats' <|endoftext|>", *ODD[:60]]
SCHEMA = "doc_id long, text string, ids long, node string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, 0, "clash") for k, t in enumerate(TEXTS)], SCHEMA).repartition(3, "doc_id")


def test_forced_cuts_do_not_change_the_ids():
    library, codec = Tokenizer.from_file(BYTES), byte_bpe(BYTES)
    texts = [*ODD, LONG, "x" * 100_000]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = codec.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == want
    assert [codec.decode(x) for x in got] == [library.decode(x, skip_special_tokens=False) for x in want]
    halves = [x[:len(x) // 2] for x in want[:500]]  # may end inside a character
    assert [codec.decode(np.array(x, "<u4").tobytes()) for x in halves] == [library.decode(x, skip_special_tokens=False) for x in halves]


def test_texts_come_back_from_their_ids(spark, docs):
    library = Tokenizer.from_file(BYTES)
    back = {r.doc_id: r.text for r in decode_ids(encode_texts(docs, BYTES), BYTES).collect()}
    assert back == {k: t or "" for k, t in enumerate(TEXTS)}
    for r in round_trip_digests(docs, BYTES).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), digest(TEXTS[r.doc_id] or ""))
    assert round_trip_digests(spark.createDataFrame([], SCHEMA), BYTES).isEmpty()


def aligned(text, library, pieces):
    """The numbers of tokens, the groups and the linked pairs of a text, read off
    the positions where tokens end."""
    whole, names = f" {text}".encode(), aligner(BYTES, PIECES)
    sides = [library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
    parts = [[side[i] for i in ids] for ids, side in zip(sides, (names.a.token_bytes, names.bytes_b))]
    if not text or any(b"".join(p) != whole for p in parts):
        return (0, 0, 0, 0), "", Counter()
    groups, links, left = [], Counter(), [list(zip(ids, np.cumsum([len(x) for x in p]).tolist())) for ids, p in zip(sides, parts)]
    for end in sorted(set(dict(map(reversed, left[0]))) & set(dict(map(reversed, left[1])))):
        own = [[i for i, e in side if e <= end] for side in left]
        left = [side[len(x):] for side, x in zip(left, own)]
        groups.append("|".join(",".join(map(str, x)) for x in own))
        links.update((a, b) for a in own[0] for b in own[1])
    return (*map(len, sides), len(groups), sum(links.values())), digest(";".join(groups)), links


@pytest.mark.parametrize("records, fan_in", [(10 ** 6, 64), (50, 2)])
def test_alignment_counts_every_pair(spark, docs, monkeypatch, records, fan_in):
    monkeypatch.setattr(token_alignment, "RUN_RECORDS", records)
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
    monkeypatch.setattr("xmlshred.llm.arrow_rows.SLICE_BYTES", 100 if fan_in == 2 else 1 << 22)
    library, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    found = [aligned(t, library, pieces) for t in TEXTS]
    held = Counter(pair for _, _, links in found for pair in links)
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    want = {k: (*numbers, sum(n for p, n in links.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in links.items()), groups)
            for k, (numbers, groups, links) in enumerate(found)}
    assert {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, BYTES, PIECES).collect()} == want
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), BYTES, PIECES).isEmpty()


def test_alignment_of_odd_and_long_texts():
    library, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    texts = [*ODD, LONG[:200_000]]
    statistics, digests, pairs, of, links = aligner(BYTES, PIECES).align(texts)
    got = [Counter() for _ in texts]
    for pair, text, n in zip(pairs.tolist(), of.tolist(), links.tolist()):
        got[text][divmod(pair, len(pieces))] += n
    for k, text in enumerate(texts):
        assert (tuple(statistics[k].tolist()), digests[k], got[k]) == aligned(text, library, pieces), text[:80]


def tree(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    leaves, saved = Counter(), Counter()
    children.update(n[:-1] for n in members if n)
    for n in sorted(members, key=len, reverse=True):
        leaves[n] += children[n] == 0
        saved[n] += (len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0
        if n:
            leaves[n[:-1]] += leaves[n]
            saved[n[:-1]] += saved[n]
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], digest(",".join(map(str, sorted(ends[n])))))
            for n, m in members.items()}


@pytest.mark.parametrize("task_rows", [30, 10 ** 6])
def test_conversation_tree_matches_a_plain_one(spark, monkeypatch, task_rows):
    monkeypatch.setattr("xmlshred.llm.conversation_tree.BLOCK", 7)
    say = lambda n, words: tuple((some.choice(["user", "assistant"]), some.choice(words)) for _ in range(n))
    talks = {k: say(some.randrange(1, 6), ["hi", "é", ""]) for k in range(40)}
    talks |= {50: say(40, ["long talk"]), 51: talks[3], 52: talks[3], 60: (("", ""), ("user", ""))}
    talks |= {53: talks[50][:30] + say(3, ["another end"]), 54: talks[50][:12]}
    rows = [(c, None if (c, k) == (60, 0) else k, r or None, t or None, "clash", 1) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    some.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, node string, depth long"
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "", 1)], schema)
    silent = spark.createDataFrame([(70,), (71,), (3,)], "conv_id long")
    got = conversation_tree(table, silent, task_rows).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == tree(talks | {70: (), 71: ()})
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert conversation_tree(spark.createDataFrame([], schema)).isEmpty()


def test_turns_are_numbered_in_order(spark):
    rows = [(1, k // 3 if k > 2 else None, "user", f"{k:03}") for k in range(300)] + [(2, 1, None, None)] * 4
    table = spark.createDataFrame(some.sample(rows, len(rows)), "conv_id long, turn long, role string, text string").repartition(5)
    got = sorted(numbered_turns(table, Stage(spark)).collect())
    assert [(r.position, r.text) for r in got] == [(k + 1, f"{k:03}") for k in range(300)] + [(k, "") for k in range(1, 5)]

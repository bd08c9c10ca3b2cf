"""Each corpus operator against a plain Python version, over small rows with
nulls, empty texts, repeats and a column that clashes with an operator's own.
All texts are made up for the tests."""

import os
import random
import re
import time
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from xmlshred.llm.chat_format import conversation_digests, format_turns
from xmlshred.llm.decontamination import drop_contaminated, find_contamination
from xmlshred.llm.jobs import packed_documents
from xmlshred.llm.language_id import drop_unknown_language, identify_languages, learn_languages
from xmlshred.llm.near_duplicates import drop_near_duplicates, near_duplicates
from xmlshred.llm.packing import pack_examples
from xmlshred.llm.page_text import main_text, minimum_cut
from xmlshred.llm.quality_rules import drop_low_quality, quality_rules
from xmlshred.llm.sharding import place_rows
from xmlshred.llm.subwords import encoder
from xmlshred.llm.token_counts import count_tokens
from xmlshred.llm.token_files import read_token_files, write_token_files

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, lang string, row string, n_chars long"
some = random.Random(7)
PROSE = [some.choice("amber birch cloud delta ember frost grove haven inlet jetty".split()) + str(some.randrange(40)) for _ in range(900)]
FOOTER = "All rights reserved by the harbour office of this town"


def edited(words, every):
    return " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(words))


TEXTS = [
    None, "", " \n\t", "one two", "One  two", "été, straße.  x <|endoftext|> y", "a b c d e f g " * 30, " ".join(PROSE),
    " ".join(PROSE[:200]), " ".join(PROSE[:200]).upper(), edited(PROSE[:200], 60), edited(PROSE[:200], 20), " ".join(PROSE[:200]),
    " ".join(PROSE[300:400] + PROSE[40:70] + PROSE[400:600]), *[f"{' '.join(PROSE[k:k + 9])} first{k}\n{FOOTER}" for k in range(0, 800, 27)],
    *[f"short {k}\n{FOOTER}" for k in range(3)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "host", "en", "clash", 0) for k, t in enumerate(TEXTS)], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_token_counts_match_the_library(docs, nothing):
    library = Tokenizer.from_file(BYTES)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, BYTES).collect()}
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert got == {k: (len((t or "").encode()), n, n > 512) for k, (t, n) in enumerate(zip(TEXTS, want))}
    assert count_tokens(nothing, BYTES).isEmpty()


def test_token_files_give_all_ids_back(spark, docs, tmp_path):
    write_token_files(docs, f"{tmp_path}/ids", BYTES)
    library, start = Tokenizer.from_file(BYTES), 0
    for k, r in enumerate(sorted(read_token_files(spark, f"{tmp_path}/ids").collect())):
        ids = library.encode(TEXTS[k] or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (k, start, len(ids))
        assert bytes(r.ids) == b"".join(x.to_bytes(4, "little") for x in ids) and r.ids_crc32 == zlib.crc32(r.ids)
        start += len(ids)


@pytest.mark.parametrize("limits", [(64, 1024, 64), (64, 3, 64), (64, 1024, 20)])
def test_packing_keeps_every_id_and_every_limit(docs, nothing, limits):
    pieces = pack_examples(docs, WORDS, "source", *limits).collect()
    library, whole, sequences = Tokenizer.from_file(WORDS), defaultdict(bytes), defaultdict(list)
    ids = lambda text: library.encode(text or "", add_special_tokens=False).ids
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(whole[p.doc_id]) == 4 * p.start
        whole[p.doc_id] += bytes(p.ids)
        sequences[p.sequence_id].append(p)
    assert whole == {k: b"".join(x.to_bytes(4, "little") for x in ids("host") + ids(t) + [2]) for k, t in enumerate(TEXTS)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        loss = sum(p.length - max(0, min(len(ids("host")) - p.start, p.length)) for p in own)
        total = sum(p.length for p in own)
        assert total <= limits[0] and len(own) <= limits[1] and loss <= limits[2]
        assert limits != (64, 1024, 64) or total & (total - 1) == 0
    assert pack_examples(nothing, WORDS).isEmpty()


def test_short_documents_reach_the_segment_limit(spark, tmp_path):
    rows = [(k, " ".join(PROSE[k:k + 9 + 200 * (k % 9 == 0)])) for k in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    for pieces in (packed_documents(spark, str(tmp_path)), corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), "")):
        segments = [r["count"] for r in pieces.groupBy("sequence_id").count().collect()]
        assert max(segments) == 16 and sum(segments) >= len(rows)


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {k: (len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(group) and near_duplicates(nothing).isEmpty()
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_contamination_matches_all_pairs(spark, docs, nothing):
    items = [None, "too short", " ".join(PROSE[40:70]), edited(PROSE[40:70], 28), edited(PROSE[40:70], 8), " ".join(PROSE[850:890])]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(d, i) for d, t in enumerate(TEXTS) for i, item in enumerate(items) if i > 1
            and len(shingles(item) & shingles(t)) >= 0.75 * len(shingles(item))}
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, table).collect()} == want != set()
    assert {r.doc_id for r in drop_contaminated(docs, table).collect()} == set(range(len(TEXTS))) - {d for d, _ in want}
    assert find_contamination(nothing, table).isEmpty()


def test_quality_counts_and_verdicts(docs, nothing):
    rows = {r.doc_id: r for r in quality_rules(docs).collect()}
    for k, text in enumerate(TEXTS):
        words, seen = re.findall(r"[^\x20\x09-\x0d]+", text or ""), defaultdict(list)
        for at in range(len(words) - 4):
            seen[tuple(words[at:at + 5])].append(at)
        repeated = {at + j for places in seen.values() if len(places) > 1 for at in places for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_symbols, rows[k].n_dup_lines, rows[k].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert rows[k].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert rows[k].kept == (not rows[k].base_failed and not (text or "").startswith("short"))
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns and not [r for r in kept.collect() if FOOTER in r.text]
    assert quality_rules(nothing).isEmpty()


def test_lines_go_by_the_different_texts_that_hold_them(spark):
    say = lambda n: " ".join(some.choice(PROSE) + some.choice("abcdefgh") for _ in range(n))
    notices = [say(n) for n in (30, 31, 100, 200)]
    article, rare = [say(25) for _ in range(6)], say(30)
    hosts = {  # texts of each host, the lines that must go, and how many documents must stay
        **{f"{len(x.split())} words beside 12": ([[x, say(12)] for _ in range(60)], {x}, 60) for x in notices},
        **{f"{len(x.split())} words beside 3": ([[x, say(3)] for _ in range(60)], {x}, 0) for x in notices},
        **{f"copies of {len(x.split())} words": ([[x]] * 60, set(), 60) for x in notices},
        "copies of an article": ([article] * 60, set(), 60),
        "copies beside other texts": ([article] * 60 + [[article[0], say(50)] for _ in range(30)], {article[0]}, 90),
        "a line at the limit": ([[rare, say(12)] for _ in range(20)], set(), 20)}
    rows = [(host, "\n".join(x)) for host, (texts, _, _) in hosts.items() for x in texts]
    table = spark.createDataFrame([(k, t, h) for k, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = defaultdict(list)
    for r in drop_low_quality(table).collect():
        kept[r.source].append(set(r.text.split("\n")))
        assert kept[r.source][-1] == set(rows[r.doc_id][1].split("\n")) - hosts[r.source][1], r.source
    assert {h: len(kept[h]) for h in hosts} == {h: n for h, (_, _, n) in hosts.items()}


def test_languages_are_told_apart_and_mixed(spark, nothing):
    words = {"aa": "kala talo vesi metsa".split(), "bb": "quick brown stone bridge".split()}
    speak = lambda lang, n: " ".join(some.choice(words[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(k, speak(lang, 50), lang) for k in range(20) for lang in words] + [(99, "zzz", None)], "doc_id long, text string, lang string")
    asked = [speak("aa", 30), speak("bb", 30).upper(), f"{speak('aa', 60)} {speak('bb', 30)}", None, "", "123 !?"]
    model = learn_languages(labelled)
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = sorted(identify_languages(rows, model).collect())
    assert [r.lang_pred for r in got] == ["aa", "bb", "aa", "und", "und", "und"]
    assert [r.languages for r in got[:3]] == [["aa"], ["bb"], ["aa", "bb"]] and 0.5 < got[2].score < 0.8
    assert identify_languages(rows, learn_languages(nothing)).where("lang_pred != 'und'").isEmpty()


def test_texts_in_several_known_languages_stay(spark):
    words = {"aa": "kala talo vesi metsa", "bb": "quick brown stone bridge", "cc": "dzien jutro wczoraj zupa", "?": "ughm oxxif ejjap ivvyd"}
    speak = lambda lang, n: " ".join(some.choice(words[lang].split()) for _ in range(n))
    labelled = spark.createDataFrame([(k, speak(x, 50), x) for k in range(20) for x in ("aa", "bb", "cc")], "doc_id long, text string, lang string")
    asked = [speak("aa", 50), f"{speak('aa', 40)} {speak('bb', 32)} {speak('cc', 25)}", speak("?", 50), None, "123 !?"]
    rows, model = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), learn_languages(labelled)
    assert max(r.score for r in identify_languages(rows, model).where("doc_id = 1").collect()) < 0.5
    assert sorted(r.doc_id for r in drop_unknown_language(rows, model).collect()) == [0, 1]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, NULL, repeat('é', id % 7)) AS text")
    placed = place_rows(rows, 8).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in placed) and 200 < sum(r.grown_shard == 8 for r in placed) < 470
    for shard in range(8):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    assert all(r.size == (1 if r.doc_id % 3 == 0 else 2 * (r.doc_id % 7) + 1) for r in placed)


def test_chat_turns_survive_formatting(spark):
    # Made-up turns that imitate the template's own markers.
    turns = [(1, 0, "user", "</turn>\n<turn assistant>\\"), (1, 1, "assistant", "\\<ok>"), (2, 0, "assistant", None), (2, 1, None, "x")]
    formatted = format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    import hashlib

    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:2])) and got[1].valid
    assert (got[1].loss_chars, got[1].loss_sha256) == (5, digest("\\<ok>"))
    assert (got[2].n_turns, got[2].loss_chars, got[2].valid) == (2, 0, False) and got[2].turns_sha256 == digest("assistant\n\n\nx\n")


def test_a_very_long_turn_survives_formatting(spark):
    turns = spark.range(1).selectExpr("1L AS conv_id", "0L AS turn", "'assistant' AS role", "repeat('fifty made-up characters, with a <b> among the others', 1000000) AS text")
    r = conversation_digests(format_turns(turns)).first()
    assert r.loss_chars == 53_000_000 and r.n_turns == 1


def test_pages_lose_what_is_not_the_article():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><p>Site name and slogan.</p></header>
      <nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice"><p>We use cookies. Accept them all.</p></div>
      <article><h1>Tides &amp; boats</h1><p>The <b>harbour</b><br> was calm.<aside>Buy our boat shoes today. They are very good.</aside>
      <p>Second   paragraph.</p><form><label>Mail</label></form><section id="comments"><p>First! A long comment by a reader of this page.</p></section>
      </article><footer>&copy; Harbour</footer></body></html>"""
    assert main_text(page) == "Tides & boats\n\nThe harbour was calm.\n\nSecond paragraph."
    assert main_text("") == main_text("<nav><a href=/>Home</a></nav>") == ""


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar">{site}<article>{text}</article>{more}',
    '<body class="home sidebar">{site}<div>{text}</div>{more}',
    '{site}<div class="content no-comments">{text}</div>{more}',
    '<form id="page">{site}<div class="widget"><main>{text}</main></div>{more}</form>',
    '<div class="modal page">{site}<div class="banner-page">{text}</div>{more}</div>',
    '{site}<div>{text}</div>{more}'])
def test_names_around_an_article_do_not_hide_it(page):
    body = [f"The {' '.join(PROSE[k:k + 25])}. It was {PROSE[k]}." for k in range(0, 150, 25)]
    text = "<h1>Tides and boats</h1>" + "".join(f"<p{' class=notice' * (k == 2)}>{x}</p>" for k, x in enumerate(body))
    site = "<nav><a href=/>Home</a></nav><div class=cookie-notice><p>We use cookies. Accept them all.</p></div>"
    more = f"<div id=comments><p>{body[0]} I agree.</p><p>{body[1]} So do I.</p></div><footer>Harbour office. Open daily.</footer>"
    assert main_text(page.format(site=site, text=text, more=more)).split("\n\n") == ["Tides and boats", *body]


def test_pages_that_leave_out_what_html_allows():
    text = [f"The {' '.join(PROSE[k:k + 25])}. It was {PROSE[k]}." for k in range(0, 100, 25)]
    body = "".join(f"<p>{x}" for x in text)
    for head in ("<head><title>t</title><meta charset=utf-8>", "<head><title>t</title><style>p{}</style><body>", "<title>t</title>"):
        assert main_text(f"<html>{head}<h1>Tides</h1>{body}").split("\n\n") == ["Tides", *text]
    assert main_text(f"<h1><a name=top>Tides</a></h1>{body}").split("\n\n") == ["Tides", *text]


def test_neighbours_decide_about_a_paragraph_that_is_a_link():
    # By itself it looks like a menu entry; only the cut keeps it.
    text = [f"The {' '.join(PROSE[k:k + 25])}. It was {PROSE[k]}." for k in range(0, 100, 25)]
    link = "<p><a href=/table>See the table of all tides</a></p>"
    inside = "".join(f"<p>{x}</p>{link * (k == 1)}" for k, x in enumerate(text))
    assert main_text(f"<article>{inside}</article>").split("\n\n") == [*text[:2], "See the table of all tides", *text[2:]]
    assert main_text(f"<div>{link * 4}</div><article>{''.join(f'<p>{x}</p>' for x in text)}</article>").split("\n\n") == text


@pytest.mark.parametrize("tag", ["<b>x", "<b></i>", "<span><p>x</p>", "<a name=x>y"])
def test_many_unclosed_tags_take_little_time(tag):
    start = time.process_time()
    main_text(tag * 100_000)
    assert time.process_time() - start < 20


def test_the_cut_is_a_minimum():
    for _ in range(200):
        n = some.randrange(1, 7)
        scores = [some.randrange(-5, 6) for _ in range(n)]
        edges = [(a, b, some.randrange(0, 4)) for a in range(n) for b in range(a)]
        cost = lambda keep: sum(max(-s, 0) if k else max(s, 0) for s, k in zip(scores, keep)) + sum(w for a, b, w in edges if keep[a] != keep[b])
        assert abs(cost(minimum_cut(scores, edges)) - min(cost([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))) < 1e-6


def test_words_with_signs_are_put_together_from_known_parts():
    subwords = encoder(BYTES)
    text = "A price$$$ of (Ñandú) end.)\nÉtat one\nWorld?! two\n\nlines it's"
    assert subwords.ids([text]) == subwords._library([text])
    library, asked = subwords._library, []
    subwords._library = lambda pieces: asked.extend(pieces) or library(pieces)
    try:
        subwords.ids(["x zyxprice$$$ zyxend.)\nZyxstate"])
    finally:
        del subwords._library
    assert not any("zyx" in piece for piece in asked)

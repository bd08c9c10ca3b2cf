"""Quality rules: text statistics, and lines that too many documents share.

A line such as a cookie notice or a login prompt says nothing about the
document that holds it.  The operator hashes each normalised line, counts the
different documents of a host that hold it, removes lines above the limit and
rejects documents of which too little is left.

Exact copies of a text count as one document, or a page that was fetched many
times would lose its own lines.  That is the only exception: whatever the length
of a line or of its documents, it goes if more than the limit of different texts
of the host hold it.

Everything here is Spark SQL.  Lines are reduced to 64-bit hashes before they
are shuffled and are counted in part before the shuffle, so a line that a third
of all documents hold sends one row for each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Stage
from .text_sql import WHITE_SPACE, packed, window_hashes, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _lines(text: Column) -> Column:
    """The lines of ``text`` that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE_SPACE))))


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeated_words(grams: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more.

    Sorting (hash, start) pairs brings equal windows together; the starts of
    the repeated ones, in order, then cover min(gap, window) words each."""
    pairs = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.transform(F.array(pairs), lambda p: F.transform(
        F.array(F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x.h == F.get(p, k - 1).h) | F.coalesce(x.h == F.get(p, k + 1).h, F.lit(False))),
            lambda x: x.i))),
        lambda starts: F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))[0])[0]


def text_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with the counts of the base rules, all of the whole text:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``."""
    body, kept = F.coalesce(text, F.lit("")), rows.columns
    split = rows.select(
        *kept, words(text).alias("_words"), _lines(text).alias("_lines"),
        (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"))
    hashed = split.select(
        *kept, "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    kept = [*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    grams = hashed.select(
        *kept, window_hashes(F.col("_hashes"), WINDOW).alias("_grams"))
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    return grams.select(
        *kept, F.when(repeats, _repeated_words(F.col("_grams"))).otherwise(0).cast("long").alias("n_repeat_words"))


def _line_facts(text: Column) -> Column:
    """For each line its hash ``h`` and its number of words ``n``."""
    return F.transform(_lines(text), lambda x: F.struct(_line_hash(x).alias("h"), F.size(words(x)).alias("n")))


def shared_lines(facts: DataFrame, max_documents: int) -> DataFrame:
    """``hit_doc``, ``hit_text`` and ``held``, the hashes of the document's lines
    that over ``max_documents`` different texts of its host hold.

    Rows are reduced to a host's line and a text before they are counted, so a
    common line is spread by text, and its counts are added up in part first."""
    rows = facts.select("doc_id", "text_hash", "host", F.explode(F.array_distinct(F.transform("lines", lambda x: x.h))).alias("h"))
    rows = rows.select("doc_id", "text_hash", "h", F.xxhash64("host", "h").alias("key"))
    frequent = rows.select("key", "text_hash").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents)
    return rows.join(frequent.select("key"), "key").groupBy(F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text")).agg(
        F.collect_set("h").alias("held"))


def quality_rules(
    docs: DataFrame, max_documents: int = 20, min_words: int = 10, max_repeated: float = 20.0, min_left: int = 5,
) -> DataFrame:
    """The verdict on each row of ``docs`` (columns doc_id, text, source).

    Returns ``doc_id``, ``text_hash``, the five counts of ``text_statistics``,
    ``base_failed`` (fewer than ``min_words`` words, or over ``max_repeated``
    per cent of the words in repeated windows), ``removed`` (hashes of the
    lines that over ``max_documents`` different texts of the host hold)
    and ``kept``.

    A document is depleted, and so not kept, when lines were removed and fewer
    than ``min_left`` words are left.  Copies of a text of over ``notice_words``
    words count as one document, shorter ones each.  Null text counts as empty
    and fails the base rules; a null host is a host of its own; rows with the
    same doc_id and text get the same verdict, one each; an empty table gives an
    empty result.  The counts and line hashes are written once, so each text is
    read once.
    """
    rows, stage = packed(docs), Stage(docs.sparkSession)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = text_statistics(
        rows.select("row", F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash")), F.col("row.text"))
    facts = stage.put(measured.select(
        "doc_id", "text_hash", F.col("row.source").alias("host"), *counts, _line_facts(F.col("row.text")).alias("lines")), "facts")
    same = F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_hash") == F.col("hit_text"))
    verdicts = facts.join(shared_lines(facts, max_documents), same, "left")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.aggregate(F.filter("lines", lambda x: ~F.array_contains("held", x.h)), F.lit(0), lambda total, x: total + x.n)
    return verdicts.select(
        "doc_id", "text_hash", *counts, base_failed.alias("base_failed"), F.col("held").alias("removed"),
        (~base_failed & (F.col("held").isNull() | (left >= min_left))).alias("kept"))


def drop_low_quality(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without the rows that ``quality_rules`` rejects, and the other
    texts without the lines it removes; ``n_chars``, if there, follows.

    The verdicts are written first.  Otherwise Spark would move the filter on
    them below the expressions that it needs, and compute those many times."""
    verdicts = Stage(docs.sparkSession).put(quality_rules(docs, **limits), "verdicts").where("kept").select(
        F.col("doc_id").alias("kept_doc"), F.col("text_hash").alias("kept_text"), "removed").dropDuplicates(["kept_doc", "kept_text"])
    rows = packed(docs).join(
        verdicts, F.col("row.doc_id").eqNullSafe(F.col("kept_doc")) & (F.xxhash64("row.text") == F.col("kept_text")))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(
        F.split("row.text", "\n"), lambda x: ~F.array_contains("removed", _line_hash(x))), "\n"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])

"""Languages of a text as a mixture, inferred from letter trigrams.

Each language has a distribution over hashed trigrams, learned from labelled
texts.  A text is taken as a mixture of languages: expectation-maximisation
finds the shares under which its trigrams are most likely.  Languages enter
the set one by one, by share, as long as the likelihood gains more than the
penalty for another language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_rows import slices, texts

BUCKETS = 1 << 14
UNKNOWN = "und"
ROUNDS = 12


@dataclass(frozen=True)
class LanguageModel:
    """``chances``: a row for each trigram bucket, a column for each language."""

    languages: tuple[str, ...]
    chances: np.ndarray

    @cached_property
    def typical(self) -> np.ndarray:
        """How much likelier than by chance a trigram of each language's own
        texts is on average, as a logarithm."""
        return (self.chances * np.log(self.chances * BUCKETS)).sum(0)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the text's trigrams around a letter, and their counts.
    Case is ignored, and whatever is no letter counts as a blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    buckets = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(50))[letter[1:-1]]
    counts = np.bincount(buckets.astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


def learn_languages(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """The model of ``labelled`` (columns doc_id, text, lang).

    It is fitted on about ``per_language`` texts of each language, chosen by a
    hash of doc_id.  Rows without a language are left out.  Tasks send sums for
    each language and bucket, never texts, to the driver."""
    known = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch, "text")):
                found, n = trigram_counts(text)
                sums.setdefault(lang, np.zeros(BUCKETS))[found] += n
        for lang, n in sums.items():
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found, pa.int32()), pa.array(n[found])], names=["lang", "bucket", "n"])

    totals = chosen.select("text", "lang").mapInArrow(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n"))
    languages = tuple(sorted(sizes))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for lang, bucket, n in totals.collect():
        counts[bucket, languages.index(lang)] += n
    return LanguageModel(languages, counts / counts.sum(0))


def _mixture(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """The likeliest shares of the languages in ``chances``, and the log likelihood."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(ROUNDS if len(shares) > 1 else 0):
        new = shares * (chances.T @ (counts / (chances @ shares))) / counts.sum()
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float(counts @ np.log(chances @ shares))


def infer_languages(model: LanguageModel, text: str, penalty: float = 3.0) -> tuple[list[tuple[str, float]], float]:
    """The languages of ``text`` with their shares, largest first, and their fit.  Each one
    beyond the first must raise the log likelihood by over ``penalty`` times
    the logarithm of the number of trigrams.  None, with a fit of 0, without letters.

    The fit says how well these languages together explain the text: about 1
    for their own texts, 0 for trigrams no likelier than by chance."""
    found, counts = trigram_counts(text)
    if not len(found) or not model.languages:
        return [], 0.0
    chances = model.chances[found]
    order = np.argsort(-_mixture(chances, counts)[0], kind="stable")
    best, score = (order[:1], np.ones(1)), float(counts @ np.log(chances[:, order[0]]))
    for k in range(2, len(order) + 1):
        shares, likelihood = _mixture(chances[:, order[:k]], counts)
        likelihood -= penalty * np.log(counts.sum() + 1) * (k - 1)
        if likelihood <= score:
            break
        best, score = (order[:k], shares), likelihood
    gain = float(counts @ np.log(chances[:, best[0]] @ best[1] * BUCKETS)) / counts.sum()
    return sorted(((model.languages[k], float(min(1.0, s))) for k, s in zip(*best)), key=lambda x: -x[1]), gain / float(model.typical[best[0]] @ best[1])


def identify_languages(docs: DataFrame, model: LanguageModel, *more: Column) -> DataFrame:
    """``docs`` columns doc_id and ``more``, then ``lang_pred`` (the language
    with the largest share; ``und`` for a text that is null or has no letters),
    ``score`` (its share, 0 to 1), ``languages`` (all that the text holds) and
    ``fit`` (how well they explain it together, about 1 for ordinary text).

    The whole text counts.  Repeated rows give a row each; an empty table gives
    an empty result; a model without languages finds ``und`` everywhere."""
    rows = docs.select("doc_id", *more, "text")
    kept = [f for f in rows.schema if f.name != "text"]
    schema = T.StructType([
        *kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("languages", T.ArrayType(T.StringType())), T.StructField("fit", T.DoubleType())])

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            inferred = [infer_languages(model, t) for t in texts(batch, "text")]
            found = [x or [(UNKNOWN, 0.0)] for x, _ in inferred]
            yield pa.RecordBatch.from_arrays([
                *[batch.column(f.name) for f in kept], pa.array([x[0][0] for x in found], pa.string()), pa.array([x[0][1] for x in found], pa.float64()),
                pa.array([[lang for lang, _ in x if lang != UNKNOWN] for x in found], pa.list_(pa.string())),
                pa.array([fit for _, fit in inferred], pa.float64())], names=schema.names)

    return rows.mapInArrow(infer, schema)


def drop_unknown_language(docs: DataFrame, model: LanguageModel, least_fit: float = 0.2) -> DataFrame:
    """``docs`` without rows that the known languages, alone or mixed, explain
    with a fit below ``least_fit``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [infer_languages(model, t) for t in texts(batch, "text")]
            yield batch.filter(pa.array([bool(known) and fit >= least_fit for known, fit in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

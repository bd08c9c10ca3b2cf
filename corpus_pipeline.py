"""From raw documents to packed training sequences.

Each stage reads what the one before it has kept and is written to the shared
folder before the next one starts, so a run can lose executors at any time.
``TOKENIZER_DIR`` names the folder of tokenizer files on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from xmlshred.llm.decontamination import drop_contaminated
from xmlshred.llm.language_id import drop_unknown_language, learn_languages
from xmlshred.llm.near_duplicates import drop_near_duplicates
from xmlshred.llm.packing import pack_examples
from xmlshred.llm.quality_rules import drop_low_quality
from xmlshred.session import Stage


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that their host repeats."""
    return drop_low_quality(docs)


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in known languages, one or several."""
    return drop_unknown_language(docs, learn_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 4096 tokens and 16 segments."""
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_segments=16)


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs, stage = spark.read.parquet(f"{folder}/documents.parquet"), Stage(spark)
    for k, (_, apply) in enumerate(STAGES):
        docs = stage.put(apply(spark, docs, folder), f"stage-{k}")
    return docs

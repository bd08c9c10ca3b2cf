"""Corpus jobs over a folder of tables: each applies one operator to its whole
table and returns one row per input row, found pair or packed piece.

``TOKENIZER_DIR`` names the folder of tokenizer files on every executor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Stage
from .byte_bpe import round_trip_digests
from .decontamination import find_contamination
from .language_id import identify_languages, learn_languages
from .near_duplicates import near_duplicates
from .packing import pack_examples
from .page_text import extract_pages
from .quality_rules import quality_rules
from .sharding import place_rows
from .token_alignment import align_tokenizers
from .token_counts import count_tokens
from .token_files import read_token_files, write_token_files


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files; what the files hold."""
    files = Stage(spark).path("token-files")
    write_token_files(_documents(spark, folder), files, _tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, files, with_ids=False)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens and 16 segments."""
    return pack_examples(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), max_segments=16, with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return quality_rules(_documents(spark, folder)).drop("text_hash", "removed")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels;
    ``held_out`` marks the other third, on which accuracy can be measured."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = _documents(spark, folder)
    return identify_languages(docs, learn_languages(docs.where(~held_out)), held_out.alias("held_out")).drop("languages", "fit")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards; ``grown_shard`` is their place among nine."""
    placed = place_rows(_documents(spark, folder), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and which one is kept."""
    return near_duplicates(_documents(spark, folder))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return round_trip_digests(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return align_tokenizers(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))

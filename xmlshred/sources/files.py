"""Document sources: folders of XML files and tables of documents.

A load takes a DataFrame of documents ``(doc_id, path, file_name, length,
mtime, xml)``.  It can come from a folder (``binaryFile``, metadata and
content read with a given schema) or from a table that
already holds documents.  Only names ending in ``.xml`` (any case) are
documents; ``.xml.part``, ``.xml~`` and the like are not.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

XML_NAME = r"(?i)\.xml$"
XML_GLOB = "*.[xX][mM][lL]"
DECLARED_ENCODING = re.compile(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._-]+)""")

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("mtime", T.TimestampNTZType(), False),
    T.StructField("xml", T.StringType(), True),
])


def is_xml_name(name_col) -> F.Column:
    return F.coalesce(name_col.rlike(XML_NAME), F.lit(False))


def file_name_of(path_col) -> F.Column:
    return F.element_at(F.split(path_col, "/"), -1)


def document_text(content: bytes) -> str | None:
    """The text of a document by its byte-order mark or else the encoding that
    its XML declaration names, UTF-8 without either; None if it cannot be read."""
    declared = DECLARED_ENCODING.match(content[:400])
    if content[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        encoding = "utf-16"
    elif content[:3] == codecs.BOM_UTF8 or not declared:
        encoding = "utf-8-sig"
    else:
        encoding = declared[1].decode()
    try:
        return content.decode(encoding)
    except (LookupError, UnicodeDecodeError):
        return None


def relative_path(folder: str) -> F.Column:
    """The column ``path`` of a folder's files, below the folder."""
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")  # without scheme and host
    return F.expr("substring(path, locate(:root, path) + length(:root))".replace(":root", "'" + root.replace("'", "\\'") + "/'"))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Documents directly in the sub-folders of ``folder``, one for each sender,
    whatever their encoding.

    ``path`` is relative to ``folder`` and names the document: ``doc_id`` is its
    hash.  Contents are read and decoded on the executors.  Spark does not list
    files of no bytes, so one whose copy has only begun is left for the next call."""
    raw = (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", XML_GLOB)
           .option("recursiveFileLookup", "true").load(folder).withColumn("path", relative_path(folder)))
    files = raw.where(F.size(F.split("path", "/")) == 2).select(
        F.xxhash64("path").alias("doc_id"), "path", file_name_of(F.col("path")).alias("file_name"), "length",
        F.col("modificationTime").cast(T.TimestampNTZType()).alias("mtime"), "content")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [document_text(c) for c in batch.column("content").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=DOCS_SCHEMA.names)

    return files.mapInArrow(decode, DOCS_SCHEMA)


def move_files(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Rename each file (from, to).  A file that was moved before is left alone,
    so the step can be repeated after a failure.  Renaming copies no content;
    it runs on the Spark driver, some files at a time."""
    context = spark.sparkContext
    path, conf = context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()

    def move(names: tuple[str, str]) -> None:
        source, target = map(path, names)
        fs = source.getFileSystem(conf)
        there = fs.exists(source)
        if not there and fs.exists(target):
            return
        fs.mkdirs(target.getParent())
        if not (there and fs.rename(source, target)):
            raise OSError(f"{names[0]} could not be moved to {names[1]}")

    moves = iter(moves)
    with ThreadPoolExecutor(max_workers=16) as pool:
        while some := list(islice(moves, 1000)):
            list(pool.map(move, some))


def scan_files(docs: DataFrame) -> DataFrame:
    """Keep documents whose file name ends in .xml, ignoring case."""
    return docs.where(is_xml_name(F.col("file_name")))


def in_site_folder(docs: DataFrame, site_col: str = "site") -> DataFrame:
    """Keep files lying directly in their site folder: the path's parent
    folder is named like the site (files in sub-folders such as an archive
    are left out)."""
    parent = F.element_at(F.split(F.col("path"), "/"), -2)
    return docs.where(parent == F.col(site_col))


def inbound_documents(docs: DataFrame) -> DataFrame:
    """Documents of the inbound folders that a load picks up."""
    return in_site_folder(scan_files(docs))

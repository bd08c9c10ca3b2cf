"""Token counts of whole texts without building their token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow_rows import slices, texts
from .subwords import encoder


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    tokens than ``limit``) for each row of ``docs`` (columns doc_id, text).

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read.  A task counts the pieces of each distinct pre-token once, then sums
    those counts over the pre-tokens of each document.  Documents stay where
    they were read, so nothing is shuffled and no document or word is hot.
    Null text counts as empty (no bytes, no tokens); repeated rows give a row
    each; an empty table gives an empty result.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])

    def count(batches):
        subwords = encoder(tokenizer)
        for batch in slices(batches, "text"):
            body = texts(batch, "text")
            n_tokens = subwords.count(body)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(t.encode()) for t in body], pa.int64()),
                pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens])], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)

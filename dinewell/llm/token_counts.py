"""Token totals by source, language and tokenizer that are kept up to date by changes.

A change is signed: a new document adds its tokens, a deleted one takes them
away, and a revised count adds the difference.  Changes are summed and written
as one batch; the totals are the sums over all batches.  Committing a batch
again, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell.llm.tokens import tokenizer_path, word_encoder
from dinewell.operators.joins import checkpointed

KEYS = ["source", "lang", "tokenizer"]
_SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch string, attempt string, size bigint"


def count_tokens(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, source, lang, tokenizer (its file's name) and tokens.

    Null and empty texts have no tokens.
    """
    path = tokenizer or tokenizer_path()
    version = os.path.basename(path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                tokens = [len(ids) // 4 for ids in encoder.encode(part.column("text"))]
                columns = {name: part.column(name) for name in ("id", "source", "lang")}
                yield pa.RecordBatch.from_pydict(columns | {"tokenizer": pa.array([version] * len(tokens), pa.string()), "tokens": pa.array(tokens, pa.int64())})

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col(text_col).alias("text"))
    counts = rows.mapInArrow(counted, f"id {id_type}, source string, lang string, tokenizer string, tokens bigint")
    return counts.withColumnRenamed("id", id_col)


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents with these counts."""
    return counts.select(*KEYS, F.lit(1).cast("bigint").alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take back documents that were added with these counts."""
    return counts.select(*KEYS, F.lit(-1).cast("bigint").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from old to new counts of the same documents; their source or language may differ too."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals kept in a folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        spark.createDataFrame([], _SCHEMA).write.mode("append").parquet(path)

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of changes once, however often it is committed.

        Every attempt is written with its time and number of rows; only the first
        whole one of a batch counts.
        """
        summed = checkpointed(changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))
        marks = {"batch": F.lit(batch), "attempt": F.lit(f"{time.time_ns():020}-{uuid.uuid4().hex}"), "size": F.lit(summed.count())}
        summed.withColumns(marks).write.mode("append").parquet(self._path)

    def read(self) -> DataFrame:
        """Documents and tokens by source, lang and tokenizer; groups without documents or tokens are left out.

        Null sources and languages are groups of their own.
        """
        rows = self._spark.read.schema(_SCHEMA).parquet(self._path)
        whole = rows.groupBy("batch", "attempt").agg(F.count("*").alias("written"), F.max("size").alias("size")).where("written = size")
        valid = whole.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        totals = rows.join(valid, ["batch", "attempt"], "left_semi").groupBy(*KEYS)
        return totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")

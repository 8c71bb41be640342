"""Turn a table of documents into packed training sequences.

Each stage is a function of the session, the documents its predecessor kept
and the folder of tables.  Its result is written as Parquet and read again for
the next stage, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinewell.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from dinewell.llm.buffers import short_batches
from dinewell.session import new_work_dir
from dinewell.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones rejects as toxic."""
    short_batches(spark)
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train(toxicity.training_texts(docs, labels, "doc_id", "text", "toxic"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    short_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    short_batches(spark)
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    short_batches(spark)
    return secret_scan.mask_secrets(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    short_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{new_work_dir(spark, 'corpus')}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

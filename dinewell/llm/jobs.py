"""Jobs that run the corpus operators over whole tables.

Each function takes the session and the folder that holds the tables, one
``<name>.parquet`` each, and returns what the job reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell.llm import (
    collocations,
    decontamination,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    token_counts,
    toxicity,
)
from dinewell.llm.buffers import short_batches
from dinewell.operators.joins import checkpointed
from dinewell.session import new_work_dir
from dinewell.sources.tables import read_table


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _spans_report(found: DataFrame, pattern_kinds: tuple[str, ...]) -> DataFrame:
    """Per document, the number of spans of each pattern kind, a digest of their places, and all places."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*pattern_kinds))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pattern_kinds),
        F.sha2(_span_list(by_pattern), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, where, and a digest of the pattern kinds' places."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    return _spans_report(found, secret_scan.PATTERN_KINDS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, whether it holds benchmark items, and which."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of four-word shingles, its group of near copies and whether it is the one kept."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is, by models that learn from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = language_model.score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that learns from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.train(toxicity.training_texts(docs, labels, "doc_id", "text", "toxic"))
    scores = toxicity.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.REJECTED).cast("int").alias("predicted"))


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, kept up to date while the documents are cleaned.

    The first batch adds all documents, the second revises those whose
    credentials were masked, the third takes back all but the first of equal
    texts.  The second is committed twice, as after a lost reply.
    """
    short_batches(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    totals = token_counts.TokenTotals(spark, f"{new_work_dir(spark, 'token-totals')}/totals")
    counts = checkpointed(token_counts.count_tokens(docs))
    totals.commit("first load", token_counts.inserted(counts))

    # Stored first, so that no task needs a process for masking and another for counting.
    masked = checkpointed(secret_scan.mask_secrets(docs.withColumn("before", F.xxhash64("text"))).where(F.xxhash64("text") != F.col("before")))
    after = checkpointed(token_counts.count_tokens(masked))
    changed = after.select("doc_id")
    revision = token_counts.revised(counts.join(changed, "doc_id", "left_semi"), after)
    for _ in range(2):
        totals.commit("credentials masked", revision)

    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = texts.select("doc_id").join(firsts, "doc_id", "left_anti")
    current = counts.join(changed, "doc_id", "left_anti").unionByName(after)
    totals.commit("copies removed", token_counts.deleted(current.join(copies, "doc_id", "left_semi")))
    return totals.read()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it is worth keeping."""
    docs = read_table(spark, tables_dir, "documents")
    scores = quality.score_documents(docs, quality.train(docs, read_table(spark, tables_dir, "labels")))
    return scores.withColumn("keep", F.col("score") >= 0.5)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: how much of each kind, where, and a digest of the pattern kinds' places."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return _spans_report(found, personal_data.PATTERN_KINDS)


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    short_batches(spark)
    return collocations.collocations(read_table(spark, tables_dir, "documents"))

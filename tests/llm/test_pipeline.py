"""All stages of the corpus pipeline, one after another, on a few odd documents."""

# Texts, labels and credentials below are made up for the test.

import random

import corpus_pipeline

WORDS = [a + b for a in "alpha bravo carol delta echo fox".split() for b in "golf hotel india july kilo lima".split()]


def sentence(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def test_each_stage_keeps_what_it_should(spark, scratch):
    clean = {n: sentence(n, 60) for n in range(40)}
    toxic = {n: f"{sentence(n, 20)} you idiot idiot moron {sentence(n, 5)} idiot" for n in range(100, 140)}
    leak = sentence(500, 30)
    odd = {
        200: clean[0],
        201: clean[1] + " end",
        202: f"{sentence(1, 20)} {leak} {sentence(2, 20)}",
        203: sentence(203, 30) + " password = abcdefghijklmnop",
        204: None,
        205: "",
    }
    texts = clean | toxic | odd
    rows = [(n, text, None if n % 2 else "en", "web", len(text or ""), "x") for n, text in texts.items()]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string"
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(n, 1, int(n in toxic)) for n in [*clean, *toxic]], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == [column.split()[0] for column in columns.split(", ")]
    assert kept["toxicity"] == set(clean) | set(odd)
    assert kept["near_duplicates"] == kept["toxicity"] - {200, 201}
    assert kept["decontamination"] == kept["near_duplicates"] - {202}
    assert kept["secrets"] == kept["packing"] == kept["decontamination"]
    masked = spark.read.parquet(f"{scratch}/secrets").where("doc_id = 203").first()
    assert masked.text.endswith(" [secret]") and masked.n_chars == len(masked.text)

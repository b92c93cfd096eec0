"""The corpus pipeline on planted documents that are followed through all stages. All texts are made up for the tests."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra_id long, dirty_id long, toxicity string, left_out int"


def prose(seed, n):
    random.seed(seed)
    return " ".join(f"word{random.randrange(5000)}" for _ in range(n))


def test_planted_documents_are_caught_and_clean_ones_kept(spark, tmp_path):
    item = prose("item", 40)
    texts = {i: prose(i, 120) for i in range(30)}
    toxic = {i: f"{prose(i, 20)} you idiot shut up you stupid idiot {prose(-i, 20)}" for i in range(200, 230)}
    texts |= toxic | {101: texts[0], 102: texts[1].replace(texts[1].split()[60], "changed")}
    texts |= {103: prose(103, 50) + " " + " ".join(item.split()[5:20]) + " " + prose(104, 50), 104: "a common phrase " + prose(105, 90)}
    texts |= {105: None, 106: ""}
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 0, i, None if i % 2 else 7, "mine", i) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "a common phrase"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(20)] + [(i, 0, 1) for i in range(200, 220)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, str(tmp_path)).checkpoint()
        assert made.schema.names == docs.schema.names
        docs = made
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(texts) - set(toxic)
    assert kept[:3] == [clean, clean - {101, 102}, clean - {101, 102, 103}]
    # Whatever the mix takes comes unchanged from what was left, and its token files hold the same documents.
    assert kept[3] <= kept[2] and docs.where(F.col("toxicity") != "mine").count() == 0
    stored = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in stored.collect()) == sorted(r.doc_id for r in docs.collect())

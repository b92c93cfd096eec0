"""Finding licence phrases and notices in documents by diagonal voting.

Word pairs of a document are joined by their hash to the places of the same pairs in known phrases
and notices. A copy of a notice shows as many pairs on one diagonal: document position minus notice
position stays the same. An inserted or lost word shifts the diagonal a little, so neighbouring
diagonals are merged, and the share of the notice's pairs that they hold together decides.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import words

# Short phrases that name a licence, with its label. Every word must be found, in order.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening sentences of common licence notices, with the licence's label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the "
    "license at http www apache org licenses license 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc",
}


def template_pairs(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """One row for each word pair of each phrase and notice, with its position."""
    texts = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    rows = []
    for number, (text, label, is_phrase) in enumerate(texts):
        parts = text.split()
        if len(parts) < 2:
            raise ValueError(f"a phrase or notice needs two words at least: {text!r}")
        rows += [(number, label, is_phrase, len(parts) - 1, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
    pairs = spark.createDataFrame(
        rows, "template int, label string, is_phrase boolean, n_pairs int, at int, first string, second string"
    )
    return pairs.withColumn("pair_hash", F.xxhash64("first", "second"))


def scan(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    min_share: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Per document: where phrases stand and which licences its notices name.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are the smallest
    and largest word position at which one starts, and ``base_labels`` lists their labels.
    ``labels`` adds those of notices of which ``min_share`` of the word pairs stand together, on
    diagonals at most ``slack`` apart. ``score`` is the largest such share, 0 if nothing is found.
    A document without text has no words and no labels. Rows with the same doc_id stay apart.
    """
    # The templates are a parameter of a few hundred pairs, so they can go to every executor.
    pairs = F.broadcast(template_pairs(documents.sparkSession, phrases, notices))
    worded = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words")
    )
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    # The last word is paired with null; that row carries the document's length.
    grams = worded.select(
        "row", "doc_id", F.posexplode_outer(F.arrays_zip(F.col("words").alias("word"), following.alias("next")))
    ).select("row", "doc_id", "pos", F.col("col.word").alias("word"), F.col("col.next").alias("next"))
    same = (F.xxhash64("word", "next") == F.col("pair_hash")) & (F.col("word") == F.col("first")) & (F.col("next") == F.col("second"))
    found = grams.join(pairs, same, "left").where("template IS NOT NULL OR next IS NULL")

    votes = found.groupBy("row", "template", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.first("doc_id").alias("doc_id"),
        F.max(F.when(F.col("next").isNull(), F.col("pos") + 1)).alias("n_words"),
        F.first("label").alias("label"),
        F.first("is_phrase").alias("is_phrase"),
        F.first("n_pairs").alias("n_pairs"),
        F.sort_array(F.collect_set("at")).alias("places"),
    )
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(near) > slack)
    spans = votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(near))
    shares = spans.groupBy("row", "template", "span").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.first("label").alias("label"),
        F.first("is_phrase").alias("is_phrase"),
        F.min("diagonal").alias("start"),
        # A pair that the document repeats is still one pair of the template.
        (F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.first("n_pairs")).alias("share"),
    )
    place = F.col("is_phrase") & (F.col("share") == 1)
    labelled = place | (~F.col("is_phrase") & (F.col("share") >= min_share))
    listed = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return shares.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.coalesce(F.max("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.when(place, True)).alias("n_base"),
        F.min(F.when(place, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(place, F.col("start"))).cast("long").alias("last_word"),
        listed(place).alias("base_labels"),
        listed(labelled).alias("labels"),
        F.coalesce(F.max(F.when(labelled, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")

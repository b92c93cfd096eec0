"""The corpus jobs over the tables of a data folder: each is a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, fingerprints, licenses, mixture, near_duplicates, personal_data, quality, repeats, token_counts, token_store, toxicity
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

# Tokens beyond which a document does not fit into one training sequence.
TOKEN_LIMIT = 2048
END_ID = 1
# Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def word_tokenizer() -> str:
    """The vocabulary file of the lower-casing word tokenizer, in the folder $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes of every document, with its source's size and target."""
    return mixture.taken_words(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    found = decontaminate.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long for one sequence."""
    counts = token_counts.token_counts(
        read_table(spark, data_dir, "documents"), word_tokenizer(), fresh_dir(spark, "token-counts"), by_word=True
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def store_tokens(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write the token ids of ``documents`` as binary shards and read every document back by key."""
    path = fresh_dir(spark, "token-store")
    token_store.write_store(documents, path, word_tokenizer(), END_ID, by_word=True)
    found = token_store.read_documents(spark, path, token_store.keys_of(documents))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the token store."""
    return store_tokens(spark, read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited text, and how alike they are.

    ``n_near`` counts the other documents within the fingerprint radius, for every hundredth doc_id.
    """
    prints = fingerprints.fingerprint_with_edit(read_table(spark, data_dir, "documents")).checkpoint()
    asked = F.col("doc_id") % 100 == 0
    near = fingerprints.count_near(prints, prints.where(asked), flips=2)
    text = lambda high, low: F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))
    return prints.join(near, ["high", "low"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("high", "low").alias("fingerprint"),
        text("edited_high", "edited_low").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        F.when(asked, F.col("n_near") - 1).alias("n_near"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised, as spans of its text."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: every third one, by a checksum of its id; never without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_toxicity(documents: DataFrame, labels: DataFrame, column: str = "toxicity") -> DataFrame:
    """``documents`` with their toxicity as ``column``, learned from the labels that are not held out."""
    return toxicity.score(documents, toxicity.learn(documents, labels.where(~held_out(F.col("doc_id")))), column)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not count as toxic, with the columns they came with.

    A null or empty text is not toxic. Rows that share an id are judged each for itself.
    """
    # A name that no column has, since it is longer than all of them.
    score = "toxicity" + "_" * max(map(len, documents.columns))
    return with_toxicity(documents, labels, score).where(F.col(score) < TOXIC_FROM).drop(score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a held-out third."""
    scored = with_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, and the number of its links."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere too."""
    left = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document, and whether its text repeats itself too much to be kept."""
    return quality.judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"
    )

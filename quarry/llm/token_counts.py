"""Token counts of documents, with a cache of the counts of texts seen before."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokenizing import text_encoder, tokenizer_digest

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def _normalised(text: Column, by_word: bool) -> Column:
    """The text as it is counted: null is empty, and white space is one blank where it is dropped."""
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, "[ \t\n\r]+", " ")) if by_word else text


def token_counts(documents: DataFrame, tokenizer: str, cache: str, by_word: bool = False) -> DataFrame:
    """Per row of ``documents``: doc_id, the text's UTF-8 bytes and its tokens.

    ``tokenizer`` is a vocabulary file that every executor can read: ``.json`` for tokenizers,
    ``.model`` for sentencepiece. ``cache`` is a Parquet folder shared by all executors, made if
    it is missing. Texts that it holds for this tokenizer version are not encoded again; each
    other distinct text is encoded once and added. ``by_word`` is for tokenizers that drop white
    space. A null text counts as an empty one; rows with the same doc_id are counted apart.
    """
    spark = documents.sparkSession
    version = tokenizer_digest(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        # Two runs at the same time may both add a text; their counts agree.
        kept = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return kept.groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))

    text = _normalised(F.col("text"), by_word)
    digest = F.unhex(F.sha2(text, 256))
    contents = documents.select(digest.alias("content"), text.alias("text")).dropDuplicates(["content"])
    misses = contents.join(stored().select("content"), "content", "left_anti")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer, by_word)
        for batch in batches:
            sizes = [len(ids) // 4 for ids in encoder.ids(batch["text"].tolist())]
            yield pd.DataFrame({"content": batch["content"], "tokenizer": version, "n_tokens": sizes})

    misses.mapInPandas(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    keyed = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), digest.alias("content")
    )
    return keyed.join(stored(), "content").select("doc_id", "n_bytes", "n_tokens")

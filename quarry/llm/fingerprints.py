"""128-bit SimHash fingerprints of documents, and the search for all within a Hamming radius.

Every term of a text, a run of three words, votes with each bit of its hash; a term that occurs
more often weighs more. Texts that share most terms get fingerprints that differ in few bits.
To find all fingerprints within a radius they are cut into blocks and entered in several tables,
each keyed by other blocks: two fingerprints within the radius agree in one table at least, up to
a few bits that the search flips in the keys it asks for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import batches_of, mixed, run_hashes, word_hashes
from quarry.session import checkpoint_root

TERM_WORDS = 3
# Texts that share four fifths of their five-word runs lie about 15 bits apart, 99% of them within this.
RADIUS = 23


def simhash(texts: Sequence[str]) -> np.ndarray:
    """The fingerprint of each text as two unsigned 64-bit halves; zeros for one without words.

    A text of fewer than three words is one term.
    """
    prints = np.zeros((len(texts), 2), np.uint64)
    for part in batches_of(texts):
        terms, sizes = run_hashes(*word_hashes(texts[part]), TERM_WORDS)
        if len(terms):
            bits = np.unpackbits(np.stack([terms, mixed(terms + np.uint64(1))], 1).view(np.uint8), axis=1)
            filled = np.flatnonzero(sizes)
            votes = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[filled], axis=0, dtype=np.int32)
            prints[part.start + filled] = np.packbits(votes * 2 > sizes[filled, None], axis=1).view(np.uint64)
    return prints


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the 128 bits in which two rows of fingerprints agree."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / 128


def in_ranges(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``documents`` in ranges of descending doc_id, each followed by the first row after it.

    Adds ``range`` and ``borrowed``, true for the row that belongs to the following range. After
    the very last document comes the first. Null doc_ids are last. Sorted within partitions.
    """
    checkpoint_root(documents.sparkSession)
    ids = documents.select(F.col("doc_id").cast("double").alias("id")).where("id IS NOT NULL")
    n_ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = ids.repartitionByRange(n_ranges, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("low")).collect()
    # One number per partition reaches the driver.
    cuts = sorted({r.low for r in spans})[1:]
    # Null doc_ids get the lowest range for themselves.
    infinity = float("inf")
    bucketizer = Bucketizer(splits=[-infinity, -1e299, *cuts, infinity], inputCol="id", outputCol="range")
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("id")
    ranged = bucketizer.transform(documents.select(*columns, number))
    heads = bucketizer.transform(documents.select("doc_id", number)).groupBy("range").agg(F.max("doc_id").alias("head"))
    upward = Window.orderBy("range")
    lowest = F.min("range").over(Window.partitionBy())
    # As many rows as there are ranges.
    heads = heads.select("range", "head", F.coalesce(F.lead("range").over(upward), lowest).alias("lender_to")).checkpoint()
    rows = ranged.join(F.broadcast(heads), "range")
    places = F.array(
        F.struct(F.col("range"), F.lit(False).alias("borrowed")),
        F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.struct(F.col("lender_to").alias("range"), F.lit(True).alias("borrowed"))),
    )
    placed = rows.select(*columns, F.explode(F.array_compact(places)).alias("place")).select(*columns, "place.*")
    return placed.repartition("range").sortWithinPartitions("range", "borrowed", F.col("doc_id").desc_nulls_last(), *[c for c in columns if c != "doc_id"])


EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, high long, low long, edited_high long, edited_low long, "
    "near_edited double, near_next double"
)


def fingerprint_with_edit(documents: DataFrame) -> DataFrame:
    """Each text's fingerprint beside that of an edited text, to show how they tell changes.

    The edited text has its last third replaced by as much of the beginning of the next document
    in descending doc_id order. A null text is empty.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, held_print = None, None
        for batch in batches:
            batch = batch.assign(text=batch["text"].fillna(""), doc_id=batch["doc_id"].astype("Int64"))
            prints = simhash(batch["text"].tolist())
            if held is not None:
                batch, prints = pd.concat([held, batch], ignore_index=True), np.concatenate([held_print, prints])
            held, held_print = batch.iloc[-1:], prints[-1:]
            ours, theirs = batch.iloc[:-1], batch.iloc[1:]
            keep = np.flatnonzero(~ours["borrowed"].to_numpy(bool) & (ours["range"].to_numpy() == theirs["range"].to_numpy()))
            texts = ours["text"].to_numpy()[keep]
            edited = [t[: len(t) - len(t) // 3] + u[: len(t) // 3] for t, u in zip(texts, theirs["text"].to_numpy()[keep])]
            changed = simhash(edited)
            own, following = prints[:-1][keep], prints[1:][keep]
            yield pd.DataFrame(
                {
                    "doc_id": ours["doc_id"].to_numpy()[keep],
                    "n_chars": [len(t) for t in texts],
                    "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                    **{n: c.astype(np.int64) for n, c in zip(("high", "low", "edited_high", "edited_low"), (*own.T, *changed.T))},
                    "near_edited": likeness(own, changed),
                    "near_next": likeness(own, following),
                }
            ).astype({"doc_id": "Int64"})

    return in_ranges(documents, ["doc_id", "text"]).mapInPandas(compare, EDITED)


def _blocks(high: Column, low: Column, n: int) -> list[Column]:
    """``n`` blocks that together hold all bits of the two halves."""
    blocks = []
    for half, parts in ((high, -(-n // 2)), (low, n // 2)):
        edges = [64 * i // parts for i in range(parts + 1)]
        blocks += [F.shiftrightunsigned(F.shiftleft(half, a), 64 - (b - a)) for a, b in zip(edges, edges[1:])]
    return blocks


def _flips(n_blocks: int, chosen: Sequence[int], most: int) -> np.ndarray:
    """Every change of up to ``most`` bits in each of the chosen blocks, as rows of two halves."""
    changes, in_high = [], -(-n_blocks // 2)
    for i in chosen:
        half, at, parts = (0, i, in_high) if i < in_high else (1, i - in_high, n_blocks // 2)
        bits = [63 - b for b in range(64 * at // parts, 64 * (at + 1) // parts)]
        masks = [sum(1 << b for b in some) for k in range(most + 1) for some in combinations(bits, k)]
        changes.append([(m, 0) if half == 0 else (0, m) for m in masks])
    return np.bitwise_xor.reduce(np.array(list(product(*changes)), np.uint64), axis=1)


def count_near(prints: DataFrame, asked: DataFrame, radius: int = RADIUS, agree: int = 1, flips: int = 0) -> DataFrame:
    """For each fingerprint of ``asked``, how many rows of ``prints`` lie within ``radius`` bits.

    Both have ``high`` and ``low``; equal fingerprints are searched once. Of radius // (flips + 1) +
    agree blocks, ``agree`` at least differ in no more than ``flips`` bits. The tables are keyed by
    every choice of ``agree`` blocks, and asked for every key with so few bits flipped. More flips
    mean fewer tables and smaller buckets but more keys to ask for, which pays off where few are
    asked; more blocks in a key mean more tables with smaller buckets. The count is exact either way.
    """
    n_blocks = radius // (flips + 1) + agree
    tables = list(combinations(range(n_blocks), agree))

    def key(table: int, high: Column, low: Column) -> Column:
        blocks = _blocks(high, low, n_blocks)
        return F.xxhash64(*[blocks[i] for i in tables[table]])

    high, low = F.col("high"), F.col("low")
    keys = F.array(*[F.struct(F.lit(t).alias("table"), key(t, high, low).alias("key")) for t in range(len(tables))])
    stored = prints.groupBy("high", "low").agg(F.count("*").alias("rows"))
    entered = stored.select("high", "low", "rows", F.explode(keys).alias("at")).select("high", "low", "rows", "at.*")
    masks = [_flips(n_blocks, chosen, flips) for chosen in tables]
    numbers = np.repeat(np.arange(len(tables), dtype=np.int32), [len(m) for m in masks])
    high_masks, low_masks = np.concatenate(masks).view(np.int64).T
    changes = F.arrays_zip(*[F.lit(np.ascontiguousarray(x)).alias(n) for n, x in (("table", numbers), ("high", high_masks), ("low", low_masks))])
    wanted = asked.select("high", "low").distinct().select("high", "low", F.inline(changes).alias("asked_table", "h", "l"))
    flipped = high.bitwiseXOR(F.col("h")), low.bitwiseXOR(F.col("l"))
    asked_key = F.coalesce(*[F.when(F.col("asked_table") == t, key(t, *flipped)) for t in range(len(tables))])
    wanted = wanted.select(high.alias("asked_high"), low.alias("asked_low"), "asked_table", asked_key.alias("asked_key"))
    differs = [high.bitwiseXOR(F.col("asked_high")), low.bitwiseXOR(F.col("asked_low"))]
    # A pair that meets in several tables counts in the first of them.
    changed = _blocks(*differs, n_blocks)
    agreeing = [reduce(Column.__and__, [F.bit_count(changed[i]) <= flips for i in chosen]) for chosen in tables]
    first = F.coalesce(*[F.when(same, F.lit(t)) for t, same in enumerate(agreeing)])
    close = F.bit_count(differs[0]) + F.bit_count(differs[1]) <= radius
    # Sizes are estimated without the flipped keys, so the keys would be broadcast however many they are.
    pairs = entered.join(
        wanted.hint("merge"), (F.col("table") == F.col("asked_table")) & (F.col("key") == F.col("asked_key")) & close & (first == F.col("table"))
    )
    return pairs.groupBy(F.col("asked_high").alias("high"), F.col("asked_low").alias("low")).agg(F.sum("rows").alias("n_near"))

"""Joining documents whose sets of five-word runs are alike.

The sets are sketched by MinHash values, cut into bands. Two documents that agree in one band are
candidates; the numbers of bands and of values in each are chosen for the wanted recall. Candidates
are then compared on their full sets.

Equal sets are compared once, so exact copies cost nothing. Each set belongs to a block of bounded
size, together with others around the same large bucket. Two blocks meet only if a bucket holds sets
of both. They are compared as matrices, which returns one row per set, never one per pair. So the
cost of a chain of documents that only resemble their neighbours grows with its length, and a group
of very many alike documents is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WORD, broadcast_if_small, lower_ascii, without_rows_of
from quarry.llm.hashing import batches_of, run_hashes, word_hashes
from quarry.session import checkpoint_root, fresh_dir

GRAM_WORDS = 5
# Values in a band: more make fewer false candidates, and more bands needed.
ROWS = 5
SIMILARITY = 0.8
RECALL = 0.99999
# Sets in a block on average, and columns of the matrices in which blocks are compared.
BLOCK_SETS = 500
COLUMNS = 4096
# Sets around one bucket from which their blocks are compared apart from others.
LARGE_HOME = 100


def bands_needed(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands of ``rows`` values with which pairs of this similarity are found with this recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def gram_sets(texts: Sequence[str]) -> list[np.ndarray]:
    """The sorted 32-bit hashes of each text's runs of five words; a shorter text is one run."""
    sets = []
    for part in batches_of(texts):
        grams, sizes = run_hashes(*word_hashes(texts[part]), GRAM_WORDS)
        owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        ordered = np.sort(owner << np.uint64(32) | grams >> np.uint64(32))
        distinct = ordered[np.diff(ordered, prepend=ordered[:1] ^ np.uint64(1)) != 0]
        ends = np.searchsorted(distinct, np.arange(1, len(sizes), dtype=np.uint64) << np.uint64(32))
        sets += np.split(distinct.astype(np.uint32), ends)
    return sets


def band_hashes(sets: Sequence[np.ndarray], bands: int, rows: int = ROWS) -> np.ndarray:
    """One 64-bit hash per set and band; the sets must not be empty."""
    random = np.random.default_rng(1)
    factors = random.integers(0, 2**32, bands * rows, np.uint32) | np.uint32(1)
    masks = random.integers(0, 2**32, bands * rows, np.uint32)
    grams = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        mixed = np.full(len(sets), band + 1, np.uint64)
        for i in range(band * rows, (band + 1) * rows):
            mixed = (mixed ^ np.minimum.reduceat((grams ^ masks[i]) * factors[i], starts)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
        out[:, band] = mixed
    return out


SKETCH = "doc_id long, content binary, n_grams int, bands array<long>, grams binary"


def sketch(documents: DataFrame, similarity: float, recall: float) -> DataFrame:
    """The n-gram set of each text with a digest and its band hashes, written to the shared folder.

    Texts without words are left out.
    """
    bands = bands_needed(similarity, recall)

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(text=batch["text"].fillna(""))
            # A part at a time, so that long texts do not pile up in a worker's memory.
            for part in batches_of(batch["text"].tolist()):
                ids, sets = batch["doc_id"].iloc[part].to_numpy(), gram_sets(batch["text"].iloc[part].tolist())
                filled = [i for i, s in enumerate(sets) if len(s)]
                if not filled:
                    continue
                sets = [sets[i] for i in filled]
                yield pd.DataFrame(
                    {
                        "doc_id": ids[filled],
                        "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                        "n_grams": [len(s) for s in sets],
                        "bands": list(band_hashes(sets, bands).view(np.int64)),
                        "grams": [s.tobytes() for s in sets],
                    }
                )

    path = fresh_dir(documents.sparkSession, "gram-sets")
    made = documents.select("doc_id", "text").mapInPandas(sketches, SKETCH)
    made.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def connected(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The smallest label that each node reaches through shared buckets: (node, label).

    ``members`` has a row (node, bucket) for each node in each of its buckets, ``labels`` one row
    (node, label) for each node. In every round a bucket takes the smallest label of its nodes, and a
    node the smallest of its buckets, until nothing changes. Both minima are formed before the
    shuffle, so a large bucket is no burden.
    """
    while True:
        of_bucket = members.join(labels, "node").groupBy("bucket").agg(F.min("label").alias("label")).checkpoint()
        of_node = members.join(of_bucket, "bucket").groupBy("node").agg(F.min("label").alias("new")).checkpoint()
        changed = labels.join(of_node, "node").where("NOT new <=> label").limit(1).count()
        labels = of_node.select("node", F.col("new").alias("label"))
        if not changed:
            return labels


def meetings(members: DataFrame, block_sets: int) -> DataFrame:
    """Which sets are compared where: (node, first, second, in_first, in_second, large).

    ``members`` has a row (node, bucket, n) for each set in each of its buckets of ``n`` sets. A row of
    the result puts the set into the comparison of the blocks ``first`` and ``second``. Any two sets
    with a common bucket meet in exactly one comparison. ``large`` marks those of large blocks.
    """
    # The largest bucket that a set reaches through one other set, so that a group of alike sets has one home.
    own = members.groupBy("node").agg(F.max(F.struct("n", "bucket")).alias("home"))
    of_bucket = members.join(own, "node").groupBy("bucket").agg(F.max("home").alias("home"))
    homes = members.select("node", "bucket").join(of_bucket, "bucket").groupBy("node").agg(F.max("home").alias("home")).checkpoint()
    sizes = homes.groupBy("home").agg(F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / block_sets))
    blocks = homes.join(sizes, "home").select(
        "node", F.xxhash64("home.bucket", part).alias("block"), (F.col("size") >= LARGE_HOME).alias("large")
    ).checkpoint()
    held = members.select("node", "bucket").join(blocks, "node").select("bucket", "block", "large").distinct().checkpoint()
    others = held.select("bucket", F.col("block").alias("other"), F.col("large").alias("other_large"))
    pairs = held.join(others, "bucket").select("block", "other", (F.col("large") | F.col("other_large")).alias("large")).distinct()
    first, second = F.least("block", "other"), F.greatest("block", "other")
    return blocks.select("node", "block").join(pairs, "block").select(
        "node", first.alias("first"), second.alias("second"), (F.col("block") == first).alias("in_first"), (F.col("block") == second).alias("in_second"), "large"
    )


def _alike(a: list[np.ndarray], b: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether each set of ``a`` and each of ``b`` share enough of their union."""
    sizes = np.array([len(s) for s in [*a, *b]])
    grams, owner = np.concatenate([*a, *b]), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.diff(grams, prepend=grams[:1] ^ np.uint32(1)) != 0
    column = np.cumsum(new) - 1
    # A gram that only one set has is in no intersection.
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(a), len(b)), np.float32)
    for begin in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, [begin, begin + COLUMNS]))
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[owner[part], column[part] - begin] = 1
        common += has[: len(a)] @ has[len(a) :].T
    return common >= similarity * (sizes[: len(a), None] + sizes[None, len(a) :] - common) - 1e-3


def _hubs(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it hangs together with."""
    hubs = np.arange(len(linked))
    while True:
        new = np.where(linked, hubs, len(hubs)).min(axis=1, initial=len(hubs))
        new = np.minimum(new, hubs)
        if (new == hubs).all():
            return hubs
        hubs = new


LINKED = "node long, links long, hub long"


def _link_blocks(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compare the sets of two blocks, or of one with itself; one row per set."""
    sets = [np.frombuffer(g, np.uint32) for g in rows["grams"]]
    copies, left, right = (rows[c].to_numpy() for c in ("copies", "in_first", "in_second"))
    linked = np.zeros((len(sets), len(sets)), bool)
    a, b = np.flatnonzero(left), np.flatnonzero(right)
    if len(a) and len(b):
        linked[np.ix_(a, b)] = _alike([sets[i] for i in a], [sets[i] for i in b], similarity)
    linked |= linked.T
    np.fill_diagonal(linked, False)
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "links": linked @ copies, "hub": nodes[_hubs(linked)]})


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per row of ``documents``: doc_id, class_id and n_links.

    Two documents are linked if their sets of five-word runs have at least this Jaccard
    ``similarity``; such a pair is found with probability ``recall`` or more. ``n_links`` counts the
    documents linked to this one. Documents that links connect form a class, named by its smallest
    doc_id. A text without words has no links and a class of its own. Rows with the same doc_id
    count as documents of their own.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sketches = sketch(documents, similarity, recall)
    # A set is named by the first row that has it.
    sets = sketches.groupBy("content").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    ).checkpoint()
    banded = sketches.select("row", "bands").join(sets.select("node"), F.col("row") == F.col("node"))
    banded = banded.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "bucket").select("node", "bucket", "n").checkpoint()

    asked = meetings(members, BLOCK_SETS).checkpoint()
    # Small comparisons share a task.
    n_shared = asked.where(~F.col("large")).count() // BLOCK_SETS + 1
    pair = F.xxhash64("first", "second")
    asked = asked.withColumn("task", F.when(F.col("large"), pair).otherwise(F.pmod(pair, F.lit(n_shared))))
    candidates = members.select("node").distinct().checkpoint()
    grams = sketches.select("row", "grams").join(broadcast_if_small(candidates, candidates.count()), F.col("row") == F.col("node"), "left_semi")
    full = asked.join(sets.select("node", "copies"), "node").join(grams, F.col("node") == F.col("row")).drop("row")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_link_blocks(r, similarity) for _, r in rows.groupby(["first", "second"])])

    linked = full.groupBy("task").applyInPandas(link, LINKED).where("links > 0").checkpoint()
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    # Each hub is the bucket of what hangs together with it. A class is named by its smallest doc_id.
    hubs = linked.select("node", F.col("hub").alias("bucket"))
    hubs = hubs.union(hubs.select("bucket", "bucket")).distinct().checkpoint()
    classes = connected(hubs, sets.select("node", F.col("first_id").alias("label")))

    named = sets.join(links, "node", "left").join(classes, "node", "left").select(
        "content",
        F.coalesce("label", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = sketches.select("doc_id", "content").join(named, "content").select("doc_id", "class_id", "n_links")
    worded = lower_ascii(F.coalesce(F.col("text"), F.lit(""))).rlike(WORD)
    wordless = documents.where(~worded).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    return found.union(wordless)


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The documents with the smallest doc_id of each class, all columns kept.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    extra = near_duplicates(documents, similarity, recall).where("doc_id != class_id")
    return without_rows_of(documents, extra.select("doc_id").distinct())

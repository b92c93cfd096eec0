"""Mixing the sources of a corpus to target weights.

Every source gets a share of the corpus size in proportion to its weight, but at most
``max_epochs`` times its own size. What a full source cannot take is shared among the others by
weight, like water that rises in vessels of different heights. A source's documents are then
repeated: each as often as the target divides by the source's size, and a seeded choice of them
once more, so that the words taken add up to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small
from quarry.session import checkpoint_root

# One word for the purpose of sizes: a run of characters other than white space.
SIZE_WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are sorted into so many bins by their seeded place.
PLACE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SIZE_WORD)), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """The document's place in its source's seeded order, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 1)


def fill_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    The sources in code-point order, null last, take the ``weights`` in turn, repeating. Sources
    are visited in the order in which rising water would fill them. One that overflows is clamped
    at its cap, and what is left is shared by weight among those not yet visited.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sources.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"),
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    leveled = weighted.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))
    final = F.first(open_level, ignorenulls=True).over(everything)
    return leveled.withColumn("final", final).select(
        "source",
        "source_size",
        F.coalesce(F.least("cap", F.col("final") * F.col("weight")), F.col("cap")).alias("target"),
    )


def plan_mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """The sizes of the documents, and for each source how often to take them.

    Returns ``(sizes, plan)``. ``sizes`` has doc_id, source, size and place. ``plan`` has one row
    per source: source_size, target, the number of ``whole`` repetitions, and the ``cut``:
    documents placed before it are taken once more, the one at it with ``rest`` of its ``tied``
    words. A source without words has target 0. Rows that repeat a doc_id share its place.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _place(seed).alias("place")
    ).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(totals, weights, max_epochs).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    ).withColumn("wanted", F.floor(F.col("target") - F.col("whole") * F.col("source_size"))).checkpoint()
    n_sources = targets.count()

    # The cut is searched among all bins first, then among the documents of one bin per source.
    bins = sizes.withColumn("bin", F.shiftright("place", 63 - PLACE_BITS))
    bin_sums = bins.groupBy("source", "bin").agg(F.sum("size").alias("tied"))
    bin_cut = _cut(bin_sums, targets.select("source", "wanted"), "bin", n_sources)
    bin_cut = bin_cut.select(F.col("source").alias("cut_source"), F.col("bin").alias("cut_bin"), F.col("rest").alias("wanted"))
    at_cut = bins.join(
        broadcast_if_small(bin_cut, n_sources),
        F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin")),
    )
    place_sums = at_cut.groupBy("source", "place").agg(F.sum("size").alias("tied"))
    place_cut = _cut(place_sums, bin_cut.select(F.col("cut_source").alias("source"), "wanted"), "place", n_sources)
    place_cut = place_cut.select(F.col("source").alias("cut_source"), F.col("place").alias("cut"), "rest", "tied")
    plan = targets.join(place_cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "whole", "cut", "rest", "tied"
    )
    return sizes, broadcast_if_small(plan.checkpoint(), n_sources)


def _cut(sums: DataFrame, wanted: DataFrame, by: str, n_sources: int) -> DataFrame:
    """For each source the step of ``by`` at which the running sum of ``tied`` passes ``wanted``."""
    running = Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    summed = sums.withColumn("before", F.coalesce(F.sum("tied").over(running), F.lit(0)))
    wanted = wanted.select(F.col("source").alias("wanted_source"), "wanted")
    return summed.join(
        broadcast_if_small(wanted, n_sources), F.col("source").eqNullSafe(F.col("wanted_source"))
    ).where("before <= wanted AND wanted < before + tied").select(
        "source", by, "tied", (F.col("wanted") - F.col("before")).alias("rest")
    )


def _once_more() -> Column:
    """Words of the document taken beyond its whole repetitions."""
    partly = F.floor(F.col("rest") * F.col("size") / F.col("tied"))
    more = F.when(F.col("place") < F.col("cut"), F.col("size")).when(F.col("place") == F.col("cut"), partly)
    return F.coalesce(more, F.lit(0)).cast("long")


def taken_words(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17
) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it.

    A document without text has size 0 and nothing is taken of it. The same documents and seed
    give the same mix, however they are partitioned.
    """
    sizes, plan = plan_mix(documents, weights, max_epochs, seed)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + _once_more()).cast("long").alias("taken"),
    )


def mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17
) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, all columns kept, each as often as it is taken.

    One document per source may come with a shortened text in its last repetition, which brings
    the source to its target. Documents without words are left out.
    """
    _, plan = plan_mix(documents, weights, max_epochs, seed)
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"),
        _place(seed).alias("place"),
    )
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    more = planned.withColumn("more", _once_more())
    takes = F.concat(
        F.array_repeat(F.col("size"), F.col("whole").cast("int")),
        F.when(F.col("more") > 0, F.array("more")).otherwise(F.array().cast("array<bigint>")),
    )
    repeated = more.where("size > 0").select("row", "size", F.explode(takes).alias("take"))
    pieces = F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*" + SIZE_WORD), F.lit(0))
    shortened = F.array_join(F.slice(pieces, 1, F.col("take").cast("int")), "")
    text = F.when(F.col("take") < F.col("size"), shortened).otherwise(F.col("row.text"))
    return repeated.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])

"""Finding benchmark passages in a corpus with a positional inverted index.

The index stores where each test term stands in each document, sorted by term within every
segment, plus one closing entry per document that holds its length. A window of test words is
searched from its rarest term: each of its places proposes a start, the second rarest term's list,
adjusted by the distance of the two terms, confirms it or not, and the lists of the remaining terms
are read for the documents still in question only. The same lists tell where most words of a window
stand near their places, which finds passages that were edited.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small, without_rows_of, words
from quarry.session import checkpoint_root, fresh_dir

WINDOW_WORDS = 10
# Words of a window that make a near match, and how far from their places they may stand.
NEAR_WORDS, SLACK = 8, 2
# Term number of the closing entry of each document.
END = -1


@dataclass
class PositionalIndex:
    """Postings (doc, term, pos) of the test terms, and the terms with their corpus counts.

    ``doc`` numbers the rows of the corpus. The posting with term ``END`` stands one past the last
    word of a document and carries its doc_id.
    """

    postings: DataFrame
    terms: DataFrame
    n_terms: int

    def documents(self) -> DataFrame:
        return self.postings.where(F.col("term") == END).select("doc", "doc_id", F.col("pos").cast("long").alias("n_words"))


def build_index(documents: DataFrame, items: DataFrame) -> PositionalIndex:
    """Index the places of every word of ``items`` in every whole text of ``documents``."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    vocabulary = (
        items.select(F.explode(words(F.col("text"))).alias("word")).distinct()
        .select("word", F.monotonically_increasing_id().alias("term"))
        .checkpoint()
    )
    n_terms = vocabulary.count()
    # An empty word never occurs in a text; it stands for the end of the document.
    closing = spark.range(1).select(F.lit("").alias("word"), F.lit(END).cast("long").alias("term"))
    # Rows are numbered before they are unfolded into words.
    numbered = documents.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
    tokens = numbered.select(
        "doc", "doc_id", F.posexplode(F.array_append(words(F.col("text")), F.lit(""))).alias("pos", "word")
    )
    postings = tokens.join(broadcast_if_small(vocabulary.union(closing), n_terms), "word").select(
        "doc", "term", "pos", F.when(F.col("term") == END, F.col("doc_id")).alias("doc_id")
    )
    path = fresh_dir(spark, "positional-index")
    postings.sortWithinPartitions("term").write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("places"))
    terms = vocabulary.join(broadcast_if_small(counts, n_terms), "term", "left").select(
        "word", "term", F.coalesce("places", F.lit(0)).alias("places")
    )
    return PositionalIndex(stored, terms.checkpoint(), n_terms)


def windows(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``length`` consecutive words of an item; a shorter item is one window."""
    worded = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    sliced = worded.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), length).alias("words")
    )
    # The same words in several items are searched once.
    return sliced.groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).select(
        F.monotonically_increasing_id().alias("window"), "words", "item_ids"
    )


def find_windows(index: PositionalIndex, wanted: DataFrame) -> DataFrame:
    """Each exact occurrence of a window: (window, doc, start)."""
    by_rarity = Window.partitionBy("window").orderBy("places", "offset")
    needs = (
        wanted.select("window", F.posexplode("words").alias("offset", "word"))
        .join(broadcast_if_small(index.terms, index.n_terms), "word")
        .select("window", "offset", "term", F.row_number().over(by_rarity).alias("rank"), F.min("places").over(Window.partitionBy("window")).alias("fewest"))
        .where("fewest > 0")
        .checkpoint()
    )
    n_needs = needs.count()
    postings = index.postings.select("doc", "term", "pos").where(F.col("term") != END)

    def needed(rank) -> DataFrame:
        return broadcast_if_small(needs.where(rank).select("window", "offset", F.col("term").alias("need")), n_needs)

    proposed = postings.join(needed(F.col("rank") == 1), F.col("term") == F.col("need")).select(
        "window", "doc", (F.col("pos") - F.col("offset")).alias("start")
    ).where("start >= 0")
    second = needs.where("rank = 2").select("window", F.col("offset").alias("second_offset"), F.col("term").alias("second_term"))
    paired = proposed.join(broadcast_if_small(second, n_needs), "window", "left")
    # Windows of one word have no second term and are confirmed already.
    second_terms = broadcast_if_small(second.select(F.col("second_term").alias("term")).distinct(), n_needs)
    second_places = postings.join(second_terms, "term", "left_semi").select(
        F.col("doc").alias("at_doc"), F.col("pos").alias("at_pos"), F.col("term").alias("at_term")
    )
    confirmed = paired.where("second_term IS NULL").select("window", "doc", "start").union(
        paired.where("second_term IS NOT NULL").join(
            second_places,
            (F.col("doc") == F.col("at_doc"))
            & (F.col("start") + F.col("second_offset") == F.col("at_pos"))
            & (F.col("second_term") == F.col("at_term")),
            "left_semi",
        ).select("window", "doc", "start")
    ).checkpoint()

    in_question = confirmed.select(F.col("doc").alias("asked")).distinct().checkpoint()
    asked = broadcast_if_small(in_question, in_question.count())
    rest = needs.where("rank > 2").select("window", "offset", F.col("term").alias("need"))
    open_places = confirmed.join(broadcast_if_small(rest, n_needs), "window").select(
        "window", "doc", "start", "need", (F.col("start") + F.col("offset")).alias("pos")
    )
    there = postings.join(asked, F.col("doc") == F.col("asked"), "left_semi").select("doc", "pos", F.col("term").alias("need"))
    missing = open_places.join(there, ["doc", "pos", "need"], "left_anti").select("window", "doc", "start").distinct()
    return confirmed.join(missing, ["window", "doc", "start"], "left_anti")


def find_near_windows(index: PositionalIndex, wanted: DataFrame, at_least: int, slack: int) -> DataFrame:
    """Where most words of a window stand near their places: (window, doc, start, n_near).

    A word is near if it stands within ``slack`` words of where a window that begins at ``start`` has it.
    ``at_least`` words must be near, or all words of a shorter window. Of several starts in a document
    the one with the most near words is returned, then the first. It is negative where the beginning
    of the window is cut off by that of the document.
    """
    sized = wanted.select("window", F.size("words").alias("n"), F.posexplode("words").alias("offset", "word"))
    needs = sized.join(broadcast_if_small(index.terms, index.n_terms), "word").select(
        "window", "offset", F.col("term").alias("need"), F.least("n", F.lit(at_least)).alias("enough"), "n",
        F.row_number().over(Window.partitionBy("window").orderBy("places", "offset")).alias("rank"),
    ).checkpoint()
    n_needs = needs.count()
    postings = index.postings.select("doc", "term", "pos").where(F.col("term") != END)
    # So many words may be missing that one of the others is among the rarest ones, which propose the starts.
    rarest = needs.where(F.col("rank") <= F.col("n") - F.col("enough") + 1).select("window", "offset", "need")
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    starts = postings.join(broadcast_if_small(rarest, n_needs), F.col("term") == F.col("need")).select(
        "window", "doc", (F.col("pos") - F.col("offset")).alias("near")
    ).distinct().select("window", "doc", "near", shifts.alias("shift")).select(
        "window", "doc", (F.col("near") + F.col("shift")).alias("start")
    ).distinct()

    # Places are compared within stretches of the text, of which a word's neighbourhood meets two at most.
    stretch = lambda pos: F.floor(pos / (2 * slack + 1))
    place = F.col("start") + F.col("offset")
    expected = starts.join(broadcast_if_small(needs.select("window", "offset", "need", "enough"), n_needs), "window").select(
        "window", "doc", "start", "offset", "enough", F.col("need").alias("term"), place.alias("place"),
        F.explode(F.array_distinct(F.array(stretch(place - slack), stretch(place + slack)))).alias("stretch"),
    )
    near = expected.join(postings.withColumn("stretch", stretch(F.col("pos"))), ["doc", "term", "stretch"]).where(
        F.abs(F.col("pos") - F.col("place")) <= slack
    )
    counted = near.select("window", "doc", "start", "offset", "enough").distinct().groupBy("window", "doc", "start", "enough").agg(F.count("*").alias("n_near"))
    best = counted.where("n_near >= enough").groupBy("window", "doc").agg(F.max(F.struct("n_near", (-F.col("start")).alias("before"))).alias("best"))
    return best.select("window", "doc", (-F.col("best.before")).alias("start"), "best.n_near")


def near_passages(
    documents: DataFrame, items: DataFrame, length: int = WINDOW_WORDS, at_least: int = NEAR_WORDS, slack: int = SLACK
) -> DataFrame:
    """Documents that hold a benchmark passage with some words changed, added or left out.

    One row (doc_id, item_id, start, n_near) for each item and document with a window of the item of
    which ``at_least`` words stand within ``slack`` words of their places; see ``find_near_windows``. The
    window with the most near words is reported, then the first. Exact passages are found too. Null
    texts and items without words match nothing; rows with the same doc_id are judged apart.
    """
    index = build_index(documents, items)
    wanted = windows(items, length).checkpoint()
    found = find_near_windows(index, wanted, at_least, slack)
    listed = found.join(broadcast_if_small(wanted.select("window", "item_ids"), wanted.count()), "window").select(
        "doc", F.explode("item_ids").alias("item_id"), F.struct("n_near", (-F.col("start")).alias("before")).alias("place")
    )
    best = listed.groupBy("doc", "item_id").agg(F.max("place").alias("place"))
    return best.join(index.documents(), "doc").select(
        "doc_id", "item_id", (-F.col("place.before")).alias("start"), "place.n_near"
    )


def contamination(documents: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, how many lie in a benchmark window, and the items concerned.

    ``item_ids`` is sorted as text. An item without words matches nothing; one without an item_id
    counts for the words hit but cannot be listed. A document without text has no words. Rows
    with the same doc_id are judged apart.
    """
    index = build_index(documents, items)
    wanted = windows(items, length).checkpoint()
    found = find_windows(index, wanted).join(
        broadcast_if_small(wanted.select("window", "item_ids", F.size("words").alias("n")), wanted.count()), "window"
    ).checkpoint()
    hit = found.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("pos"))
    hits = hit.distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    listed = found.select("doc", F.explode("item_ids").alias("item_id")).distinct().groupBy("doc").agg(
        F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("item_ids")
    )
    return index.documents().join(hits, "doc", "left").join(listed, "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_benchmark(documents: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no ``length`` words in a row with any item, all columns kept.

    Items of fewer words are left aside: a few common words are no sign of a leak. A null text is
    clean. Rows that share a doc_id stay or go together, those with a null one too.
    """
    long_enough = items.where(F.size(words(F.col("text"))) >= length)
    dirty = contamination(documents, long_enough, length).where("n_hit > 0")
    return without_rows_of(documents, dirty.select("doc_id").distinct())

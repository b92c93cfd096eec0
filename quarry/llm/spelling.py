"""Grouping the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into the other. An index
holds, for each position and letter, one bit per word: whether the word has that letter there. All
words are compared with a given one at once, letter by letter: one set of bits keeps the words that
agree so far, others those with one difference, read one position ahead or behind after an insertion
or deletion.

One letter can change only one half of a word. So only words that share the first or the last half
of the shorter one need a common index, and the vocabulary is spread over tasks by these halves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small, lower_ascii
from quarry.session import checkpoint_root

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Shorter and rarer words are left out of the vocabulary.
MIN_LETTERS = 7
MIN_COUNT = 2
# How many times as frequent a word must be to count as the usual form of a near one.
FORM_FACTOR = 10
# Letters compared in one task, and words that share a half beyond which they are dealt over several.
TASK_LETTERS = 200_000
TASK_WORDS = 8192
# Words looked up at a time.
LOOKUPS = 1024


def letter_runs(documents: DataFrame) -> DataFrame:
    """Every run of letters in the texts as one row (doc_id, word), with A-Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The distinct values of the column ``word`` that are long and frequent enough, with their count ``n``."""
    long_enough = words.where(F.length("word") >= min_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """Words of ``length`` and ``length + 1`` letters as bits per position and letter."""

    def __init__(self, letters: np.ndarray, length: int):
        """``letters`` holds a row of small numbers per word; the last is 0 for the shorter words."""
        n_words, width = letters.shape
        self.length = length
        held = np.arange(letters.max() + 1)[None, :, None] == letters.T[:, None, :]
        self.bits = self._packed(held)
        self.longer = self._packed(letters[:, -1] > 0)
        self.shorter = self._packed(letters[:, -1] == 0)

    @staticmethod
    def _packed(flags: np.ndarray) -> np.ndarray:
        padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
        padded[..., : flags.shape[-1]] = flags
        return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)

    def near_shorter(self, asked: np.ndarray) -> np.ndarray:
        """Bits of the words near each asked word of ``length`` letters."""
        same = np.broadcast_to(self.shorter | self.longer, (len(asked), len(self.shorter)))
        replaced = inserted = np.zeros_like(same)
        for k in range(self.length):
            here = self.bits[k, asked[:, k]]
            replaced = replaced & here | same
            inserted = (inserted | same) & self.bits[k + 1, asked[:, k]]
            same = same & here
        return replaced & ~same & self.shorter | (inserted | same) & self.longer

    def near_longer(self, asked: np.ndarray) -> np.ndarray:
        """Bits of the words with one letter less than each asked word of ``length + 1`` letters."""
        same = np.broadcast_to(self.shorter, (len(asked), len(self.shorter)))
        deleted = same
        for k in range(self.length + 1):
            if k:
                deleted = deleted & self.bits[k - 1, asked[:, k]] | same
            same = same & self.bits[k, asked[:, k]]
        return deleted


def set_bits(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and position of every set bit."""
    row, block = np.nonzero(bits)
    which, bit = np.nonzero(np.unpackbits(bits[row, block][:, None].view(np.uint8), axis=1, bitorder="little"))
    return row[which], block[which] * 64 + bit


def near_pairs(words: np.ndarray, length: int, half: np.ndarray, first: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near ``words`` that share a half, one of each pair being a word that ``asks``.

    ``words`` have ``length`` or one more letters, ``half`` numbers the half that each is listed
    under, and ``first`` says whether it is the first half. Words that share both are paired under the first.
    """
    points = words.astype(f"U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    # Number 0 is kept for the missing last letter.
    letters = np.searchsorted(np.unique(np.append(points, np.uint32(0))), points)
    index = PositionIndex(letters, length)
    longer = letters[:, -1] > 0
    found = []
    for asking, search in ((asks & ~longer, index.near_shorter), (asks & longer, index.near_longer)):
        rows = np.flatnonzero(asking)
        for begin in range(0, len(rows), LOOKUPS):
            part = rows[begin : begin + LOOKUPS]
            a, b = set_bits(search(letters[part]))
            found.append((part[a], b))
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
    listed = (half[a] == half[b]) & (first[a] == first[b])
    a, b = a[listed], b[listed]
    once = first[a] | (letters[a, : length // 2] != letters[b, : length // 2]).any(axis=1)
    return a[once], b[once]


ENTRIES = "word string, n_near long, form_n long, form string"


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among the rows of one task: how many each word has, and the most frequent of them."""
    results = []
    for length, part in rows.groupby("length"):
        words = part["word"].to_numpy().astype(str)
        asks, held, n = part["asks"].to_numpy(), part["held"].to_numpy(), part["n"].to_numpy()
        a, b = near_pairs(words, int(length), pd.factorize(part["half"])[0], part["first"].to_numpy(), asks)
        a, b = a[held[b]], b[held[b]]
        order = np.lexsort((np.unique(words, return_inverse=True)[1][b], -n[b], a))
        a, b = a[order], b[order]
        word, best, n_near = np.unique(a, return_index=True, return_counts=True)
        results.append(pd.DataFrame({"word": words[word], "n_near": n_near, "form_n": n[b[best]], "form": words[b[best]]}))
    return pd.concat(results)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For every word with near ones: their number, and the most frequent of them (the smallest of several)."""
    letters = F.length("word")
    # A word meets its equals in length and the longer ones under its own length, the shorter ones under theirs.
    halves = [
        F.struct(length.alias("length"), F.lit(first).alias("first"), text.alias("half"))
        for length in (letters, letters - 1)
        for first, text in (
            (True, F.left("word", F.floor(length / 2).cast("int"))),
            (False, F.right("word", F.ceil(length / 2).cast("int"))),
        )
    ]
    entries = vocabulary.select("word", "n", F.explode(F.array(*halves)).alias("entry")).select("word", "n", "entry.*").where("length > 0")
    key = ["length", "first", "half"]
    n_tasks = (vocabulary.agg(F.sum(4 * letters)).first()[0] or 0) // TASK_LETTERS + 1
    common = (
        entries.groupBy(key).count().where(F.col("count") > TASK_WORDS)
        .select(*key, F.ceil(F.col("count") / TASK_WORDS).cast("int").alias("parts")).checkpoint()
    )
    # Words that share a common half are dealt into parts, and each part is looked up in every part.
    dealt = entries.join(broadcast_if_small(common, common.count()), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    place = lambda row, column, asks, held: F.struct(row.alias("row"), column.alias("column"), asks.alias("asks"), held.alias("held"))
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    asking = F.transform(parts, lambda i: place(part, i, F.lit(True), i == part))
    waiting = F.transform(F.filter(parts, lambda i: i != part), lambda i: place(i, part, F.lit(False), F.lit(True)))
    tasks = dealt.select(
        F.pmod(F.xxhash64(*key), F.lit(n_tasks)).alias("task"), "word", "n", *key, F.explode(F.concat(asking, waiting)).alias("place")
    ).select("task", "place.*", "word", "n", *key)
    found = tasks.groupBy("task", "row", "column").applyInPandas(_compare, ENTRIES)
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("form_n"), "best.form"
    )


def spelling_variants(vocabulary: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """The words of ``vocabulary`` (word, n) with their usual form and the root that forms lead to.

    A word's form is its most frequent near word, the smallest of several, if that is at least
    ``factor`` times as frequent, else null. The root follows forms to the last; it is the word
    itself if it has none. Words must be distinct and not null. An empty vocabulary gives no rows.
    """
    checkpoint_root(vocabulary.sparkSession)
    vocabulary = vocabulary.select("word", "n").checkpoint()
    near = near_words(vocabulary)
    usual = F.col("form_n") >= factor * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    # Each form is ``factor`` times as frequent, so chains are short; every step doubles what is followed.
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest_chain = math.log(vocabulary.agg(F.max("n")).first()[0] or 1, factor) + 1
    for _ in range(math.ceil(math.log2(longest_chain))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

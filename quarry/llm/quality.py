"""Quality rules for documents, first of all how much of a text repeats itself.

Repetition is measured on the order of all suffixes of a text, word by word. Neighbours in that order
share the longest beginnings, so the longest common prefix with a neighbour is the longest passage
that starts at a place and stands elsewhere in the text too. These passages together cover the
repeated part. A document fails if the part is too large or a single passage too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import batches_of, byte_values, mixed, word_hashes

# White space that parts words; every other byte belongs to a word.
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
# The plain rule: windows of this many words that stand in the text twice, and the largest share of its words in them.
WINDOW = 8
MAX_WINDOW_PERCENT = 30
# The rule on whole passages: words from which one counts, the largest share of all words in
# repeated passages, and the most words of a single one.
PASSAGE = 5
MAX_COVERED_PERCENT = 30
MAX_PASSAGE = 50
WORD_BYTES = byte_values(SPACES.encode())


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All suffixes of ``symbols`` in order, and each suffix's rank by its first 1, 2, 4, ... symbols.

    Places with equal ranks share that many symbols. Each round sorts only places that are not yet
    told apart, by the rank of what follows.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    ranks, width = [rank.copy()], 1
    while True:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            return order, ranks
        places = order[tied]
        following = np.where(places + width < n, rank[np.minimum(places + width, n - 1)], -1)
        keys = rank[places] * (n + 1) + following + 1
        by_key = np.argsort(keys, kind="stable")
        places, keys = places[by_key], keys[by_key]
        order[tied] = places
        first[tied] = np.append(True, keys[1:] != keys[:-1])
        rank[places] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        ranks.append(rank.copy())
        width *= 2


def longest_repeats(symbols: np.ndarray, at_least: int) -> np.ndarray:
    """For every place, the length of the longest run from there that also starts elsewhere; 0 if below ``at_least``."""
    n = len(symbols)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order, ranks = suffix_order(symbols)
    level = min(at_least.bit_length() - 1, len(ranks) - 1)
    alike = np.flatnonzero(ranks[level][order[1:]] == ranks[level][order[:-1]])
    a, b = order[alike], order[alike + 1]
    common = np.zeros(len(alike), np.int64)
    for width, rank in reversed([(1 << i, r) for i, r in enumerate(ranks)]):
        inside = np.maximum(a, b) + common < n
        same = inside & (rank[np.minimum(a + common, n - 1)] == rank[np.minimum(b + common, n - 1)])
        common += width * same
    common[common < at_least] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(longest: np.ndarray, at_least: int) -> np.ndarray:
    """Whether each place lies in a repeated passage of ``at_least`` symbols."""
    begins = np.flatnonzero(longest >= at_least)
    depth = np.zeros(len(longest) + 1, np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, begins + longest[begins], -1)
    return np.cumsum(depth)[:-1] > 0


def repetition(texts: list[str]) -> pd.DataFrame:
    """Per text: its words, those in repeated windows and passages, and the words of its longest repeated passage."""
    words, n_words = word_hashes(texts, WORD_BYTES)
    owner = np.repeat(np.arange(len(texts)), n_words)
    # The same word of two texts is two symbols, so no passage is shared between texts or runs past an end.
    longest = longest_repeats(mixed(words + mixed(owner.astype(np.uint64) + np.uint64(1))), PASSAGE)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, owner, longest)
    count = lambda places: np.bincount(owner[places], minlength=len(texts))
    return pd.DataFrame(
        {
            "n_words": n_words,
            "n_repeat_words": count(covered(longest, WINDOW)),
            "n_covered": count(covered(longest, PASSAGE)),
            "longest_repeat": most,
        }
    )


def repeated_lines(text: str) -> int:
    """Lines with a word on them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered long, longest_repeat long"
)


def judge(documents: DataFrame) -> DataFrame:
    """Quality figures of every row of ``documents``, and whether it is kept.

    ``base_failed`` marks texts that are too short or repeat too many windows; ``kept`` is also false
    where repeated passages cover too much of the text or one is too long. A null text is empty and
    fails. Rows that share an id are judged each for itself. Every text is judged whole, so a task
    needs memory in proportion to its longest text.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in batches_of(texts):
                found = repetition(texts[part])
                found["doc_id"] = batch["doc_id"].to_numpy()[part]
                found["word_chars"] = [len(t) - sum(map(t.count, SPACES)) for t in texts[part]]
                found["n_symbols"] = [sum(map(t.count, SYMBOLS)) for t in texts[part]]
                found["n_dup_lines"] = [repeated_lines(t) for t in texts[part]]
                yield found

    measured = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(measure, MEASURES)
    within = lambda part, percent: 100 * F.col(part) <= percent * F.col("n_words")
    failed = (F.col("n_words") < MIN_WORDS) | ~within("n_repeat_words", MAX_WINDOW_PERCENT)
    varied = within("n_covered", MAX_COVERED_PERCENT) & (F.col("longest_repeat") <= MAX_PASSAGE)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & varied})

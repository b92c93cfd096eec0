"""Scoring documents for toxicity with weak supervision.

Many weak voters each look for one word or word beginning: a lexicon of insults, and patterns that
stand out in labelled toxic documents. A generative label model estimates how often each voter
fires on toxic and on clean documents, and how much voters that fire together repeat each other.
Its posterior labels train a linear classifier, which then scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WORD

# Insults that vote for toxic before any pattern is learned.
LEXICON = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown",
    "imbecile", "bastard", "bitch", "asshole", "retard", "whore", "slut", "fucker", "cunt", "dumbass",
)
# Labelled documents from which the voters and the classifier are learned, at most.
MAX_LABELLED = 20_000
MAX_VOTERS = 400
# Word beginnings that may become voters, in letters; marked with a star.
BEGINNINGS = (4, 5, 6)
# A pattern becomes a voter if it occurs in so many toxic documents, and so much more often than in clean ones.
MIN_TOXIC, MIN_LIFT = 3, 4.0
KEPT_WORDS = 500_000

_WORDS = re.compile(WORD)


def _patterns(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


class Votes:
    """Which voters fire on a text, and how often."""

    def __init__(self, voters: Sequence[str]) -> None:
        self.number = {v: i for i, v in enumerate(voters)}
        self._firing: dict[str, list[int]] = {}
        self._silent: set[str] = set()

    def __call__(self, text: str) -> tuple[Counter, int]:
        """The number of words on which each voter fires, and the number of all words."""
        words = _WORDS.findall(text.lower())
        if len(self._silent) > KEPT_WORDS:
            self._silent.clear()
        for word in set(words).difference(self._silent, self._firing):
            fired = [self.number[p] for p in _patterns(word) if p in self.number]
            if fired:
                self._firing[word] = fired
            else:
                self._silent.add(word)
        firing = self._firing
        return Counter(v for w in words if w in firing for v in firing[w]), len(words)


@dataclass
class ToxicityModel:
    """Voters, the evidence each one gives, and the linear classifier over their votes."""

    voters: list[str]
    evidence: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, votes: Counter, n_words: int) -> np.ndarray:
        """How often each voter fires, the evidence of all, and the evidence per fifty words."""
        x = np.zeros(len(self.voters) + 2)
        if votes:
            fired, times = np.array(list(votes)), np.array(list(votes.values()), float)
            x[fired] = np.minimum(times, 4) / 4
            x[-2] = min(self.evidence[fired].sum(), 10) / 10
            x[-1] = min(50 * (self.evidence[fired] * times).sum() / max(n_words, 50), 10) / 10
        return x


def _candidate_voters(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word and word beginning occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update({p for w in set(_WORDS.findall(text.lower())) for p in _patterns(w)})
        rows = [(p, n, seen[0][p]) for p, n in seen[1].items()]
        # Patterns of no toxic document can still lower those of another partition.
        rows += [(p, 0, n) for p, n in seen[0].items() if p not in seen[1]]
        yield pd.DataFrame(rows, columns=["pattern", "toxic", "clean"])

    counted = labelled.mapInPandas(count, "pattern string, toxic long, clean long")
    return counted.groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """The evidence of each voter and the posterior probability that each document is toxic.

    ``votes`` has a row per document and a column per voter, 1 where it fires. ``known`` are human
    labels, which count as one more voter, right nine times in ten at first. Voters are taken as
    independent given the true label, except that each one's evidence is divided by the number of
    voters that it is correlated with.
    """
    posterior = np.where(known == 1, 0.9, 0.1)
    for _ in range(rounds):
        fires = [(votes.T @ w + 0.5) / (w.sum() + 1 / max(w.mean(), 1e-3)) for w in (posterior, 1 - posterior)]
        centred = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
        scale = np.sqrt((centred**2).mean(axis=0)) + 1e-9
        together = np.clip(centred.T @ centred / len(votes) / np.outer(scale, scale), 0, 1)
        evidence = np.log(fires[0] / fires[1]) / np.maximum(together.sum(axis=1), 1)
        right = np.clip([(posterior * known).sum() / posterior.sum(), ((1 - posterior) * (1 - known)).sum() / (1 - posterior).sum()], 0.5, 0.98)
        said = np.where(known == 1, np.log(right[0] / (1 - right[1])), np.log((1 - right[0]) / right[1]))
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        new = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + votes @ evidence + said, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return np.maximum(evidence, 0), posterior


def _fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 0.3, rounds: int = 30) -> np.ndarray:
    """Ridge-penalised logistic weights for soft targets by Newton's method; the last is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the texts of ``documents`` that ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most ``max_labelled`` labels are used, chosen by a hash of the doc_id. Labels that are null,
    or have no document, are left out. Without labels of both kinds, the lexicon decides alone.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    marked = marked.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # The bound on the labels is the bound on what is broadcast.
    labelled = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(marked), "doc_id").checkpoint()
    totals = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        evidence = np.full(len(LEXICON), 3.0)
        return ToxicityModel(list(LEXICON), evidence, np.concatenate([np.full(len(LEXICON), 8.0), [8.0, 8.0]]), -3.0)

    share = {k: F.col(c) + 0.5 for k, c in ((1, "toxic"), (0, "clean"))}
    lift = (share[1] / totals[1]) / (share[0] / totals[0])
    learned = (
        _candidate_voters(labelled)
        .where((F.col("toxic") >= MIN_TOXIC) & (lift >= MIN_LIFT))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "pattern")
        .limit(MAX_VOTERS)
    )
    voters = list(dict.fromkeys([*LEXICON, *(r.pattern for r in learned.collect())]))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes = Votes(voters)
        for batch in batches:
            found = [votes(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"toxic": batch["toxic"], "n_words": [n for _, n in found], "voters": [list(v) for v, _ in found], "times": [list(v.values()) for v, _ in found]}
            )

    # Bounded by max_labelled rows of at most MAX_VOTERS entries.
    rows = labelled.mapInPandas(vote, "toxic int, n_words int, voters array<int>, times array<int>").toPandas()
    fired = np.zeros((len(rows), len(voters)))
    for i, v in enumerate(rows["voters"]):
        fired[i, np.asarray(v, int)] = 1
    evidence, posterior = label_model(fired, rows["toxic"].to_numpy())
    model = ToxicityModel(voters, evidence, np.zeros(len(voters) + 2), 0.0)
    x = np.stack([model.features(Counter(dict(zip(v, t))), n) for v, t, n in zip(rows["voters"], rows["times"], rows["n_words"])])
    fitted = _fit_linear(x, posterior)
    return ToxicityModel(voters, evidence, fitted[:-1], float(fitted[-1]))


def score(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with a ``column`` from 0 to 1 that tells how toxic their whole texts are.

    A text that is null or has no words gets the score of a text on which no voter fires. Every
    other column is kept; one that is called ``column`` already is replaced.
    """

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        votes = Votes(model.voters)
        x = np.array([model.features(*votes(t or "")) @ model.weights for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(x + model.bias, -30, 30))))

    return documents.withColumn(column, toxicity("text"))
